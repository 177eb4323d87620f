"""Similarity join of whole documents on their word n-grams.

Two documents are linked if the Jaccard similarity of their sets of five-word
shingles is at least 0.8.  The join returns every document with the component
of links it belongs to, so copies are never expanded into pairs.

1. Each text becomes a set of shingle hashes.  Documents with equal sets form
   one class, and only its first document goes on.
2. MinHash bands bring possibly similar classes into one family.  A pair at the
   threshold misses all 32 bands with probability 5e-8, more similar ones less.
3. The families are dealt out in blocks of bounded size, and each task joins its
   block by walking a prefix tree of the sets (see ``trie``).  A family larger
   than a block is cut into tiles, and every pair of tiles is one block.
4. Components of the links found give the result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.components import components
from telemetra.llm.hashing import MinHasher, mixed, shingle_sets
from telemetra.llm.storage import stored
from telemetra.llm.trie import PERCENT, PrefixTree

SHINGLE_WORDS = 5
BANDS, ROWS = 32, 4
#: Shingles that one task holds for one block.
BLOCK_SHINGLES = 400_000


def sign_documents(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Set size, set digest and band keys of every document's shingles.

    Needs ``doc_id`` and ``text``.  A text without words, or NULL, has size 0,
    and its digest and keys are NULL.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = MinHasher(BANDS, ROWS)
        for batch in batches:
            sizes, digests, keys = [], [], []
            for values in shingle_sets(batch.column(1), shingle_words):
                sizes.append(len(values))
                if not len(values):
                    digests.append(None)
                    keys.append(None)
                    continue
                sums = values.sum(dtype=np.uint64), mixed(values).sum(dtype=np.uint64)
                digests.append(b"".join(int(x).to_bytes(8, "big") for x in sums))
                keys.append(hasher.keys(values))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()), pa.array(keys, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "digest", "keys"],
            )

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sign, "doc_id long, n_shingles long, digest binary, keys array<long>"
    )


def families(classes: DataFrame) -> DataFrame:
    """``member`` and ``component`` of classes that share a band key.

    ``classes`` has ``doc_id`` and ``keys``.  Each class is linked only to the
    smallest one with the same key, never to all of them.
    """
    keyed = classes.select("doc_id", F.explode("keys").alias("key"))
    leaders = keyed.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last"))
    # Stored, so that Spark can split the join where many classes share one key.
    links = keyed.join(stored(leaders.where("leader < last").drop("last")), "key")
    return components(links.select(F.col("doc_id").alias("a"), F.col("leader").alias("b")))


def deal_blocks(members: DataFrame, sizes: DataFrame, block_shingles: int) -> DataFrame:
    """Blocks of bounded size that together hold every pair of a family.

    Returns ``doc_id`` with its ``block``, the ``tree`` that holds it there and
    the tree to search (``queries``, -1 for none).  Small families are packed
    together by hash; a large one is cut into tiles, and a document of it goes to
    one block per tile.
    """
    sized = members.join(sizes, members["member"] == sizes["doc_id"]).select("doc_id", "component", "n_shingles")
    totals = stored(sized.groupBy("component").agg(F.sum("n_shingles").alias("total")))
    small = totals.agg(F.sum(F.when(F.col("total") <= block_shingles, F.col("total")))).first()[0] or 0
    packs = 2 * small // block_shingles + 1
    tiles = F.ceil(F.col("total") / (block_shingles // 2)).cast("long")
    sized = sized.join(totals, "component").withColumn("tiles", F.when(F.col("total") <= block_shingles, 1).otherwise(tiles))
    tile, other = F.pmod(F.xxhash64("doc_id"), "tiles"), F.col("other")
    return sized.select("*", tile.alias("tile"), F.explode(F.sequence(F.lit(0).cast("long"), F.col("tiles") - 1)).alias("other")).select(
        "doc_id",
        F.when(F.col("tiles") == 1, F.pmod(F.xxhash64("component"), F.lit(packs)))
        .otherwise(F.xxhash64("component", F.least("tile", other), F.greatest("tile", other)))
        .alias("block"),
        # Two tiles of one family: the documents of the first look up the second.
        F.struct("component", "tile").alias("tree"),
        F.when(F.col("tile") <= other, F.struct("component", F.col("other").alias("tile"))).alias("queries"),
    )


def join_block(table: pa.Table, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT) -> pa.Table:
    """Links between the documents of one block, one per linked document."""
    ids = table["doc_id"].to_numpy()
    sets = list(shingle_sets(table["text"].combine_chunks(), shingle_words))
    names = {}
    number = lambda tree: -1 if tree is None else names.setdefault((tree["component"], tree["tile"]), len(names))
    trees = np.array([number(tree) for tree in table["tree"].to_pylist()])
    queries = np.array([number(tree) for tree in table["queries"].to_pylist()])
    found = PrefixTree(sets, trees).link(queries, percent)
    linked = found != np.arange(len(ids))
    return pa.table({"a": ids[linked], "b": ids[found[linked]]})


def similar_documents(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, percent: int = PERCENT, block_shingles: int = BLOCK_SHINGLES
) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document.

    ``component_id`` is the smallest ``doc_id`` reachable by links, the document
    itself included.  Words are separated by white space and compared with A-Z
    lower-cased; a text of fewer than five words has one shingle, all of it.
    Documents without words, or with a NULL text, are linked with nothing.
    Rows that repeat a ``doc_id`` come back as often as they came.  Other columns
    are ignored.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = stored(sign_documents(documents, shingle_words))
    classes = signed.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("class_id"))
    firsts = signed.join(classes, [signed["digest"] == classes["digest"], signed["doc_id"] == classes["class_id"]], "left_semi")
    firsts = firsts.dropDuplicates(["doc_id"])
    blocks = deal_blocks(families(firsts), firsts.select("doc_id", "n_shingles"), block_shingles)
    links = (
        documents.join(blocks, "doc_id")
        .groupBy("block")
        .applyInArrow(lambda table: join_block(table, shingle_words, percent), "a long, b long")
    )
    merged = components(links)
    classes = classes.join(merged, classes["class_id"] == merged["member"], "left").select(
        "digest", F.coalesce("component", "class_id").alias("component_id")
    )
    return signed.join(classes, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )
