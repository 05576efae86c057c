"""Operators that prepare text for training language models.

Every operator takes and returns Spark frames.  Texts are read whole; a null text counts as an
empty one.  Columns that an operator does not name are ignored, or kept where its docstring says so.
"""
