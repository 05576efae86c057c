"""Exact n-gram Jaccard join of whole texts, and the groups that its links form.

Texts are sets of word n-grams.  Three steps keep the work small and lose no link:

1. Two sets can only be similar if most of each set's n-grams occur elsewhere.  Counting in which texts
   each n-gram occurs leaves few sets; the n-grams move packed, as a few bytes each.
2. The n-grams of the sets that are left get one global order, rare ones first.  Similar sets must share
   one of their first n-grams, so only sets that share one meet.  Sets that share such an n-gram are
   joined in a prefix tree, which stores common beginnings once; subtrees are skipped when the n-grams
   still to come cannot make up the overlap, or when they are linked already.
3. Sets that share a first n-gram but are still in different groups are compared pair by pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from actlake.llm.words import mix, small_batches, text_bytes, text_chunks, word_ranges
from actlake.operators.graph import component_labels
from actlake.session import stored, stored_result

WORDS, PERCENT = 5, 75
#: Sets that one prefix tree holds at most, beside the one that ties a large group's trees together.
TREE_SETS = 2_000
#: An n-gram counts as frequent from one in so many on; no more than this number can be.
FREQUENT_RARITY = 1_000_000
#: The n-grams of no more than about so many bytes of text are counted at once.
BUCKET_BYTES = 16 << 20
#: Buckets for each shuffle partition; with one each, chance would give a few partitions several and many none.
BUCKETS_EACH = 4
#: N-grams are hashed for about so many bytes of text at once; the arrays for it take some sixty times as much.
CHUNK_BYTES = 250_000
_SEEN = np.uint16(0xFFFF)


def ngram_sets(texts: list[bytes], words: int = WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of each text as sorted hashes, and each one's text.

    Words are separated by white space, with A-Z in lower case.  A text of fewer words, but not none,
    has its whole sequence as its only n-gram.
    """
    hasher, starts, ends, first = word_ranges(texts)
    hashes, sizes = hasher(starts, ends), np.diff(first)
    begin = np.repeat(first[:-1], np.maximum(0, np.minimum(sizes, 1) + np.maximum(0, sizes - words)))
    owner = np.repeat(np.arange(len(texts)), np.where(sizes > 0, np.maximum(1, sizes - words + 1), 0))
    place = np.arange(len(owner)) - np.searchsorted(owner, owner) + begin
    total = np.zeros(len(owner), np.uint64)
    for k in range(words):
        inside = place + k < first[owner + 1]
        total = total * np.uint64(0x9E3779B97F4A7C15) + np.where(inside, hashes[np.minimum(place + k, len(hashes) - 1)], np.uint64(k))
    total = mix(total)
    order = np.lexsort((total, owner))
    total, owner = total[order], owner[order]
    new = np.ones(len(total), bool)
    new[1:] = (total[1:] != total[:-1]) | (owner[1:] != owner[:-1])
    return total[new], owner[new]


def _described(documents: DataFrame, words: int, with_items: bool) -> DataFrame:
    """Each text's number of n-grams, a key that equal sets share (null if empty) and, if asked for, the n-grams."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches):
            texts = text_bytes(batch.column(1))
            for a, b in text_chunks(texts, CHUNK_BYTES):
                items, owner = ngram_sets(texts[a:b], words)
                sizes = np.bincount(owner, minlength=b - a)
                keys = np.zeros(b - a, np.uint64)
                np.add.at(keys, owner, mix(items))
                columns = [batch.column(0).slice(a, b - a), pa.array(sizes), pa.array(mix(keys + sizes.astype(np.uint64)).view(np.int64), mask=sizes == 0)]
                if with_items:
                    columns.append(pa.ListArray.from_arrays(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32), pa.array(items.view(np.int64))))
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n", "set_key", "items"][:len(columns)])

    schema = "doc_id long, n long, set_key long" + ", items array<long>" * with_items
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def _bucket_count(text_bytes: int, partitions: int) -> int:
    return max(BUCKETS_EACH * partitions, -(-text_bytes // BUCKET_BYTES))


def _mostly_shared(documents: DataFrame, words: int, percent: int, packed_items: int = 500_000) -> DataFrame:
    """Ids of the texts of whose n-grams at least ``percent`` in a hundred occur in other texts too.

    Tasks send each n-gram once per pack of texts, to the bucket that its hash names.  An n-gram with
    two texts in a pack is settled there and sent without a text, so one that is everywhere costs each
    bucket no more than an entry per pack.  A bucket answers each pack with the text of every n-gram that
    other packs have too.  Short hashes may let a text too many through, never too few.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = _bucket_count(size, int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = TaskContext.get().partitionId() << 32
        ids: list[np.ndarray] = []
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        n_texts = 0

        def packed() -> pa.RecordBatch:
            items, owner = (np.concatenate(x) for x in zip(*parts))
            parts.clear()
            order = np.argsort(items)
            items, owner = items[order], owner[order]
            del order
            sizes = np.bincount(owner, minlength=n_texts)
            new = np.concatenate(([True], items[1:] != items[:-1]))
            shared = ~new
            shared[:-1] |= shared[1:]
            settled = np.bincount(owner[shared], minlength=n_texts)
            keys, texts = items[new], np.where(shared[new], _SEEN, owner[new])
            del items, owner, new, shared
            # Keys are in order, so each bucket begins at the least key whose upper half leads to it.
            cuts = np.searchsorted(keys, np.array([-(-(b << 32) // buckets) << 32 for b in range(buckets)], np.uint64))
            cuts = np.append(cuts, len(keys))
            short = (keys * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(32)).astype(np.uint32)
            rows = [(b, number, short[i:j].tobytes(), texts[i:j].tobytes(), None) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
            rows.append((number % buckets, number, sizes.astype(np.int32).tobytes(), settled.astype(np.int32).tobytes(), np.concatenate(ids).tobytes()))
            names = ["bucket", "pack", "keys", "texts", "ids"]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), [pa.int32(), pa.int64(), *[pa.binary()] * 3])], names=names)

        for batch in small_batches(batches):
            texts, own = text_bytes(batch.column(1)), batch.column(0).to_numpy(zero_copy_only=False).astype(np.int64)
            for a, b in text_chunks(texts, CHUNK_BYTES):
                for c in range(a, b, 20_000):
                    items, owner = ngram_sets(texts[c:min(b, c + 20_000)], words)
                    if len(items):
                        parts.append((items, (owner + n_texts).astype(np.uint16)))
                    ids.append(own[c:min(b, c + 20_000)])
                    n_texts += len(ids[-1])
                    if parts and (sum(len(i) for i, _ in parts) > packed_items or n_texts > 40_000):
                        yield packed()
                        number, n_texts = number + 1, 0
                        ids, parts = [], []
                    elif n_texts > 40_000:
                        ids, n_texts = [], 0
        if parts:
            yield packed()

    def count(group: pd.DataFrame) -> pd.DataFrame:
        heads = group[group.ids.notna()].assign(shared=lambda g: g.texts)[["pack", "ids", "keys", "shared"]].rename(columns={"keys": "sizes"})
        group = group[group.ids.isna()]
        if not len(group):
            return heads
        keys = np.concatenate([np.frombuffer(k, np.uint32) for k in group["keys"]])
        texts = np.concatenate([np.frombuffer(t, np.uint16) for t in group.texts])
        ends = np.cumsum([len(k) // 4 for k in group["keys"]])[:-1]
        order = np.argsort(keys, kind="stable")
        same = keys[order][1:] == keys[order][:-1]
        shared = np.zeros(len(keys), bool)
        shared[order] = np.concatenate(([False], same)) | np.concatenate((same, [False]))
        shared &= texts != _SEEN
        found = [own[seen].tobytes() for own, seen in zip(np.split(texts, ends), np.split(shared, ends))]
        return pd.concat([heads, pd.DataFrame({"pack": group["pack"].to_numpy(), "ids": None, "sizes": None, "shared": found})])

    def judged(group: pd.DataFrame) -> pd.DataFrame:
        head = group[group.ids.notna()].iloc[0]
        sizes = np.frombuffer(head.sizes, np.int32)
        found = np.frombuffer(b"".join(group.shared[group.ids.isna()]), np.uint16)
        total = np.frombuffer(head.shared, np.int32) + np.bincount(found, minlength=len(sizes))
        return pd.DataFrame({"doc_id": np.frombuffer(head.ids, np.int64)[(sizes > 0) & (100 * total >= percent * sizes)]})

    sent = documents.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null").mapInArrow(packs, "bucket int, pack long, keys binary, texts binary, ids binary")
    counted = sent.groupBy("bucket").applyInPandas(count, "pack long, ids binary, sizes binary, shared binary")
    return counted.groupBy("pack").applyInPandas(judged, "doc_id long")


class PrefixTree:
    """Sets in one global order, stored by their common beginnings, and the links found among them."""

    def __init__(self, percent: int):
        self.percent = percent
        self.sets: list[np.ndarray] = []
        self.parent: list[int] = []
        self.links: list[tuple[int, int]] = []
        #: A node: its n-grams, children by first n-gram, sets ending here, their least and most n-grams, one group or not.
        self.root = [np.zeros(0, np.int64), {}, [], 1 << 60, 0, None]

    def _group(self, x: int) -> int:
        while self.parent[x] != x:
            self.parent[x] = x = self.parent[self.parent[x]]
        return x

    def add(self, items: np.ndarray) -> None:
        """Link a set to one similar set of each group in the tree, then store it."""
        me = len(self.sets)
        self.sets.append(items)
        self.parent.append(me)
        self._search(self.root, items, me, 0, 0)
        self._store(items, me)

    def _search(self, node: list, items: np.ndarray, me: int, overlap: int, passed: int) -> None:
        part, children, here, least, most, one = node
        if not most or 100 * min(len(items), most) < self.percent * max(len(items), least):
            return
        if one is not None and self._group(one) == self._group(me):
            return
        if len(part):
            at = np.minimum(np.searchsorted(items, part), len(items) - 1)
            overlap, passed = overlap + int((items[at] == part).sum()), passed + len(part)
            left = min(len(items) - int(np.searchsorted(items, part[-1], side="right")), most - passed)
            if (100 + self.percent) * (overlap + left) < self.percent * (len(items) + max(least, passed)):
                return
        for other in here:
            if (100 + self.percent) * overlap >= self.percent * (len(items) + passed) and self._group(other) != self._group(me):
                self.links.append((other, me))
                self.parent[self._group(me)] = self._group(other)
        for child in children.values():
            self._search(child, items, me, overlap, passed)
        if one is None:
            below = [*here, *(c[5] for c in children.values())]
            if None not in below and len({self._group(x) for x in below}) == 1:
                node[5] = below[0]

    def _store(self, items: np.ndarray, me: int) -> None:
        node, at = self.root, 0
        while True:
            node[3], node[4] = min(node[3], len(items)), max(node[4], len(items))
            if node[5] is not None and self._group(node[5]) != self._group(me):
                node[5] = None
            if at == len(items):
                node[2].append(me)
                return
            child = node[1].get(int(items[at]))
            if child is None:
                node[1][int(items[at])] = [items[at:], {}, [me], len(items), len(items), me]
                return
            part = child[0]
            n = min(len(part), len(items) - at)
            differ = np.flatnonzero(part[:n] != items[at:at + n])
            same = int(differ[0]) if len(differ) else n
            if same < len(part):
                lower = [part[same:], *child[1:]]
                child[:] = [part[:same], {int(part[same]): lower}, [], child[3], child[4], child[5]]
            node, at = child, at + same


def _ordered_sets(documents: DataFrame, words: int, percent: int) -> DataFrame:
    """Distinct sets that may have a partner: set_id (their smallest doc_id), set_key, items in the global order, keys."""
    # Stored first, the ids have a known size: if they are few, no text moves to meet them.
    candidates = stored(_mostly_shared(documents, words, percent).distinct(), "candidates")
    kept = documents.join(candidates, "doc_id", "left_semi")
    described = _described(kept, words, True)
    sets = stored(described.where("n > 0").groupBy("set_key").agg(F.min("doc_id").alias("set_id"), F.first("items").alias("items")), "ngram-sets")
    total = sets.agg(F.sum(F.size("items"))).first()[0] or 0
    counts = sets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("n")).where((F.col("n") > 2) & (F.col("n") * FREQUENT_RARITY >= total))
    found = counts.toArrow()
    items = found.column("item").to_numpy()
    order = np.argsort(items)
    frequent = sets.sparkSession.sparkContext.broadcast((items[order], np.minimum(120, 4 * np.log2(found.column("n").to_numpy()[order])).astype(np.int64)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, classes = frequent.value
        for batch in batches:
            coded, keys = [], []
            for own in batch.column(2):
                own = own.values.to_numpy()
                level = np.zeros(len(own), np.int64)
                if len(known):
                    at = np.minimum(np.searchsorted(known, own), len(known) - 1)
                    level = np.where(known[at] == own, classes[at], 0)
                own = np.sort(level << 56 | (own.view(np.uint64) >> np.uint64(8)).astype(np.int64))
                coded.append(own)
                keys.append(own[:len(own) - -(-percent * len(own) // 100) + 1])
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(coded, pa.list_(pa.int64())), pa.array(keys, pa.list_(pa.int64()))], names=["set_key", "set_id", "items", "keys"])

    return sets.mapInArrow(run, "set_key long, set_id long, items array<long>, keys array<long>")


def _tree_links(sets: DataFrame, entries: DataFrame, percent: int) -> DataFrame:
    """Links within trees of sets that share a first n-gram; each set joins the largest such company."""
    sizes = entries.groupBy("key").agg(F.count("*").alias("size"), F.min("set_id").alias("hub")).where("size > 1")
    homes = entries.join(sizes, "key").groupBy("set_id").agg(F.max(F.struct("size", "key", "hub")).alias("home")).select("set_id", "home.*")
    trees = F.ceil(F.col("size") / TREE_SETS).cast("int")
    own = homes.select("set_id", "key", F.pmod(F.xxhash64("set_id"), trees).cast("int").alias("tree"))
    hubs = homes.select("key", "hub", trees.alias("trees")).distinct().select(F.col("hub").alias("set_id"), "key", F.explode(F.sequence(F.lit(0), F.col("trees") - 1)).alias("tree"))

    def run(group: pd.DataFrame) -> pd.DataFrame:
        tree = PrefixTree(percent)
        group = group.sort_values("set_id")
        for items in group["items"]:
            tree.add(np.asarray(items))
        ids = group.set_id.to_numpy()
        return pd.DataFrame([(ids[a], ids[b]) for a, b in tree.links], columns=["a", "b"], dtype="int64")

    placed = own.union(hubs).distinct().join(sets.select("set_id", "items"), "set_id")
    return placed.groupBy("key", "tree").applyInPandas(run, "a long, b long")


def _pair_links(sets: DataFrame, entries: DataFrame, links: DataFrame, percent: int) -> DataFrame:
    """Links between sets that share a first n-gram but are in different groups so far."""
    labels = component_labels(links).select(F.col("node").alias("set_id"), "component")
    named = entries.join(labels, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    mixed = named.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("key")
    open_entries = stored(named.join(mixed, "key", "left_semi"), "open-entries")
    a, b = (open_entries.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("set_id", "component", "n", "place"))) for side in "ab")
    # What two similar sets have in common begins early enough in both to make up the overlap they need.
    reaches = lambda side: (100 + percent) * (F.col(f"n_{side}") - F.col(f"place_{side}")) >= percent * (F.col("n_a") + F.col("n_b"))
    fits = (F.col("component_a") < F.col("component_b")) & reaches("a") & reaches("b")
    pairs = a.join(b, "key").where(fits).select(F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for x, y in zip(batch.column(2), batch.column(3)):
                x, y = x.values.to_numpy(), y.values.to_numpy()
                both = len(np.intersect1d(x, y, assume_unique=True))
                similar.append((100 + percent) * both >= percent * (len(x) + len(y)))
            yield pa.RecordBatch.from_arrays(batch.columns[:2], names=["a", "b"]).filter(pa.array(similar, pa.bool_()))

    items = lambda side: sets.select(F.col("set_id").alias(side), F.col("items").alias(f"items_{side}"))
    return pairs.join(items("a"), "a").join(items("b"), "b").select("a", "b", "items_a", "items_b").mapInArrow(run, "a long, b long")


def similar_groups(documents: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Groups of documents whose n-gram sets are alike, directly or through others.

    Two documents link when 100 * intersection >= ``percent`` * union of their sets.  Returns, per row of
    ``documents``, ``doc_id``, ``n_shingles`` (the set's size) and ``component_id``, the smallest doc_id
    reachable by links, itself included.  Texts without words are null, empty or blank; they link with
    nothing.  Rows with equal sets always share a group; rows without id have no group.
    """
    def named() -> DataFrame:
        sets = stored_result(lambda: _ordered_sets(documents, words, percent), "ordered-sets")
        entries = stored(sets.select("set_id", F.size("items").alias("n"), F.posexplode("keys").alias("place", "key")), "first-ngrams")
        links = stored(_tree_links(sets, entries, percent), "tree-links")
        more = stored_result(lambda: _pair_links(sets, entries, links, percent), "pair-links")
        groups = component_labels(links.union(more))
        return sets.join(groups, sets["set_id"] == groups["node"], "left").select("set_key", F.coalesce("component", "set_id").alias("component"))

    found = _described(documents, words, False).join(stored_result(named, "set-groups"), "set_key", "left")
    return found.select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, by 5-word n-grams and a similarity of 0.75."""
    return similar_groups(spark.read.parquet(f"{data_dir}/documents.parquet"))
