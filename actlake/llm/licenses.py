"""Finding texts that are a known licence, word for word but for wording that does not matter.

A text is reduced to a canonical form, and the digest of that form is joined with the digests of known
licences.  Copies that differ in case, punctuation, line breaks, comment marks, list numbers, copyright
holders or the spellings below get the same digest.
"""

from __future__ import annotations

import re
from importlib.resources import files

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Spellings that count as one, as licence matching commonly treats them.
SPELLINGS = {
    "licence": "license", "licences": "licenses", "licenced": "licensed", "sub license": "sublicense", "copyright holder": "copyright owner",
    "copyright holders": "copyright owners", "organisation": "organization", "favour": "favor", "whilst": "while", "merchantibility": "merchantability",
    "https": "http",
}
# Wordings that name a licence's holder, or where its publisher has its office, in canonical words.
HOLDERS = r"(?<= neither the name of ).{1,200}?(?= nor the names of )|(?<= software is provided by ).{1,200}?(?= as is )|(?<= in no event shall ).{1,200}?(?= be liable )"
OFFICES = r" (51 franklin st(reet)?( fifth floor)?|59 temple pl(ace)?( suite 330)?|675 mass ave) (boston|cambridge) ma \d{5}( \d{4})?( usa)?(?= )| http fsf org(?= )"
# Advice on using a licence, which many copies leave out.
ADVICE = re.compile(r"(?<=END OF TERMS AND CONDITIONS).*|ADDENDUM: How to use this License.*|For more information, please refer to.*", re.DOTALL)
_WARRANTY = (
    "THE SOFTWARE IS PROVIDED \"AS IS\" AND THE AUTHOR DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE INCLUDING ALL IMPLIED WARRANTIES OF "
    "MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL THE AUTHOR BE LIABLE FOR ANY SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES "
    "WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN "
    "CONNECTION WITH THE USE OR PERFORMANCE OF THIS SOFTWARE."
)
# Short public licence texts by their usual short names; longer ones are files in license_texts.
KNOWN = {
    "MIT": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the "
    "\"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, "
    "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: "
    "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software. THE SOFTWARE IS PROVIDED "
    "\"AS IS\", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR "
    "PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE AUTHORS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION "
    "OF CONTRACT, TORT OR OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE.",
    "ISC": "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above "
    f"copyright notice and this permission notice appear in all copies. {_WARRANTY}",
    "0BSD": f"Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted. {_WARRANTY}",
}


def canonical(text: Column) -> Column:
    """Words in lower case with single spaces, without copyright lines and titles such as "MIT License"."""
    text = F.lower(F.coalesce(text, F.lit("")))
    text = F.regexp_replace(text, r"(?m)^[^\p{L}\p{N}(©]*(copyright\s*)?(\(c\)|©|copyright\s+[\d<\[{]).*$", " ")
    text = F.regexp_replace(text, r"(?m)^\W*all rights reserved\W*$|(?<!\S)\(?\d{1,2}[.)](?=\s)", " ")
    text = F.regexp_replace(text, r"\A\W*(the )?[\w-]+( [\w-]+)? licen[sc]e( \(\w+\))?\W*(?m:$)", " ")
    text = F.concat(F.lit(" "), F.trim(F.regexp_replace(text, r"[^\p{L}\p{N}]+", " ")), F.lit(" "))
    for spelling, usual in SPELLINGS.items():
        text = F.replace(text, F.lit(f" {spelling} "), F.lit(f" {usual} "))
    return F.trim(F.regexp_replace(F.regexp_replace(text, OFFICES, ""), HOLDERS, "owner"))


def known_licenses(spark: SparkSession) -> DataFrame:
    """The licences above and those in license_texts, as ``license`` and ``text``, with and without advice on their use."""
    stored = [(f.name.removesuffix(".txt"), f.read_text("utf-8")) for f in files("actlake.llm").joinpath("license_texts").iterdir()]
    rows = {(name, form) for name, text in [*KNOWN.items(), *stored] for form in (text, ADVICE.sub("", text))}
    return spark.createDataFrame(sorted(rows), "license string, text string")


def with_license(documents: DataFrame, known: DataFrame) -> DataFrame:
    """Add ``license_digest`` of each whole text and ``license``, null where the text is no known one.

    ``known`` has ``license`` and ``text``; of several names for one text the first in order counts.
    Texts without a word, null ones too, match nothing.  Columns of these names are replaced.
    """
    digest = lambda: F.when(canonical(F.col("text")) != "", F.sha2(canonical(F.col("text")), 256))
    names = known.select("license", digest().alias("license_digest")).groupBy("license_digest").agg(F.min("license").alias("license"))
    return documents.drop("license").withColumn("license_digest", digest()).join(names, "license_digest", "left")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The known licence that each document is a copy of, if any."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return with_license(documents, known_licenses(spark)).select("doc_id", "license_digest", "license")
