"""Near-duplicate detection using SimHash fingerprints and Hamming distance.

Fingerprints are deduplicated first, so each is searched once regardless of how often it occurs.
"""

from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from quillmeter.llm.arrays import unpack_bits, pack_bits
from quillmeter.llm.columns import text_digest, sanitized_text
from quillmeter.llm.components import connected_components
from quillmeter.llm.hamming_trie import find_spanning_edges
from quillmeter.operators.skew import join_group_aggregates, materialize_for_join
from quillmeter.scratch import materialize
from quillmeter.session import add_package_to_worker_path

SEED = 42
SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHINGLE_BATCH_SIZE = 1 << 15


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (16 hex digits) and `component_id` for each row of `docs`.

    Fingerprints within a Hamming distance of `max_distance` are connected. `component_id` is the
    lowest ID in the connected component, and is null only if all its IDs are null. Null texts and
    texts without words have a fingerprint of zero and are grouped like any other.

    Long texts are not truncated. Every input row produces one output row, including duplicates
    and rows with a null ID. Other columns are ignored, and empty input returns no rows.
    """
    fingerprints = _compute_fingerprints(
        docs, shingle_words, F.col("doc_id").alias("member")
    )
    representatives = _find_group_representatives(fingerprints, max_distance)
    return join_group_aggregates(fingerprints, representatives, "fingerprint").select(
        F.col("member").alias("doc_id"),
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        F.coalesce("first", "member").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per `find_near_duplicate_groups` group: the one with the lowest ID.

    Null IDs sort last. Ties are broken by text digest, then arbitrarily. All columns pass through,
    and empty input returns no rows.
    """
    member_key = F.struct(
        F.col("doc_id").isNull().alias("lacks_id"), "doc_id", text_digest()
    )
    fingerprints = _compute_fingerprints(
        docs, shingle_words, member_key.alias("member")
    )
    grouped = join_group_aggregates(
        fingerprints,
        _find_group_representatives(fingerprints, max_distance),
        "fingerprint",
    )
    is_representative = F.col("member") == F.col("first")
    duplicates = materialize_for_join(
        grouped.filter(F.col("first").isNotNull())
        .groupBy("member", is_representative.alias("is_first"))
        .count()
        .filter(~F.col("is_first") | (F.col("count") > 1)),
        "surplus_members",
    )
    rows = docs.select(F.struct("*").alias("row"), member_key.alias("member"))
    # The anti join also drops representatives whose key is repeated, so restore one row for each.
    repeated_keys = materialize_for_join(
        duplicates.filter("is_first").select("member"), "repeated_members"
    )
    restored = rows.join(repeated_keys, "member", "left_semi").dropDuplicates(
        ["member"]
    )
    return rows.join(duplicates, "member", "left_anti").union(restored).select("row.*")


def compute_simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Compute the unsigned 64-bit SimHash of a UTF-8 text.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. Words are split on
    ASCII whitespace, and only A to Z are lowercased. Repeated shingles count once per occurrence,
    and a text with fewer than `shingle_words` words is treated as a single shingle.
    """
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, offset, None) for offset in range(width)))
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    bit_counts = np.zeros(64, np.int64)
    shingle_count = 0
    while len(batch := np.fromiter(islice(hashes, SHINGLE_BATCH_SIZE), np.uint64)):
        bit_counts += unpack_bits(batch).sum(axis=0, dtype=np.uint16)
        shingle_count += len(batch)
    return int(pack_bits(2 * bit_counts > shingle_count)[0])


def _compute_fingerprints(
    docs: DataFrame, shingle_words: int, member_key: Column
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    add_package_to_worker_path(docs.sparkSession)

    @F.arrow_udf("long")
    def simhash_udf(texts: pa.Array) -> pa.Array:
        unsigned_hashes = [
            compute_simhash(text.as_py(), shingle_words) for text in texts
        ]
        return pa.array(np.array(unsigned_hashes, np.uint64).view(np.int64))

    fingerprint = simhash_udf(sanitized_text().cast("binary")).alias("fingerprint")
    return materialize(docs.select(member_key, fingerprint), "fingerprints")


def _find_group_representatives(
    fingerprints: DataFrame, max_distance: int
) -> DataFrame:
    """Map each `fingerprint` in a multi-row group to the group's lowest member key, `first`."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("member").alias("own"), F.count("*").alias("rows")
        ),
        "distinct_fingerprints",
    )
    roots = connected_components(
        find_spanning_edges(distinct.select("fingerprint"), max_distance)
    )
    roots = roots.union(roots.select("root", "root").distinct()).toDF(
        "fingerprint", "root"
    )
    duplicate_groups = materialize(
        distinct.join(roots, "fingerprint", "left")
        .filter(F.col("root").isNotNull() | (F.col("rows") > 1))
        .select("fingerprint", "own", F.coalesce("root", "fingerprint").alias("root")),
        "shared_fingerprints",
    )
    representatives = duplicate_groups.groupBy("root").agg(F.min("own").alias("first"))
    return join_group_aggregates(duplicate_groups, representatives, "root").select(
        "fingerprint", "first"
    )
