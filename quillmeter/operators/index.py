"""Inverted index representations: postings, posting lists, posting blocks and word positions.

A corpus here has the columns `document` and `line`; positions also need `file_path` and `line_no`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillmeter.functions.words import explode_words, tokenize
from quillmeter.operators.ranking import with_range_blocks, with_running_total
from quillmeter.operators.skew import join_group_aggregates
from quillmeter.scratch import materialize

DOCUMENT_SEPARATOR = ", "
LINES_PER_BLOCK = 4_096


def occurrences(
    corpus: DataFrame, tokenizer: str = "folded", unit: str = "document"
) -> DataFrame:
    """Return one row of `word` and `unit` for every word occurrence."""
    return corpus.select(explode_words("line", tokenizer), unit)


def build_postings(
    corpus: DataFrame, tokenizer: str = "folded", unit: str = "document"
) -> DataFrame:
    """Count the `occurrences` of each `word` per document, or per value of the column `unit`."""
    return (
        occurrences(corpus, tokenizer, unit)
        .groupBy("word", unit)
        .agg(F.count("*").alias("occurrences"))
    )


def with_document_count(postings: DataFrame) -> DataFrame:
    """Add each word's `document_count` to its postings. The postings are scanned twice."""
    counts = postings.groupBy("word").agg(F.count("*").alias("document_count"))
    return join_group_aggregates(postings, counts, "word", "document_count")


def build_posting_lists(
    pairs: DataFrame, ordered: bool = False, per_file: bool = False
) -> DataFrame:
    """Return one row per `word`, with its distinct `documents` as a sorted array.

    A shuffle by word and document deduplicates the pairs and spreads a frequent word over all
    tasks, so only its distinct documents are collected in a single task. If even those are too many
    for one row, use `build_postings` or `build_posting_blocks`. If `ordered`, rows are sorted by
    word.

    Set `per_file` to skip the first shuffle when each pair occurs once per file, since a word then
    has no more pairs than there are files.
    """
    pairs = pairs.select("word", "document")
    pairs, collect_fn = (
        (pairs, F.collect_set) if per_file else (pairs.distinct(), F.collect_list)
    )
    if ordered or per_file:
        pairs = (
            pairs.repartitionByRange("word") if ordered else pairs.repartition("word")
        )
    posting_lists = pairs.groupBy("word").agg(
        F.sort_array(collect_fn("document")).alias("documents")
    )
    return posting_lists.sortWithinPartitions("word") if ordered else posting_lists


def build_inverted_index(
    corpus: DataFrame, tokenizer: str = "folded", ordered: bool = False
) -> DataFrame:
    """Map each `word` to the sorted array of `documents` that contain it."""
    return build_posting_lists(occurrences(corpus, tokenizer), ordered)


def format_posting_lists(index: DataFrame) -> DataFrame:
    """Format each word's `documents` as a delimited string and add their `document_count`."""
    return index.select(
        "word",
        F.size("documents").cast("long").alias("document_count"),
        F.array_join("documents", DOCUMENT_SEPARATOR).alias("documents"),
    )


def build_posting_blocks(pairs: DataFrame, block_size: int = 128) -> DataFrame:
    """Split each word's sorted distinct documents into numbered blocks of at most `block_size`."""
    range_blocks = with_range_blocks(
        pairs.select("word", "document").distinct(), ["word", "document"]
    )
    numbered = with_running_total(range_blocks, ["word"], ["document"], place=F.lit(1))
    block_no = F.floor((F.col("place") - 1) / block_size) + 1
    blocks = numbered.groupBy("word", block_no.cast("int").alias("block_no")).agg(
        F.sort_array(F.collect_list("document")).alias("documents")
    )
    return blocks.select(
        "word",
        "block_no",
        F.size("documents").alias("document_count"),
        F.element_at("documents", 1).alias("first_document"),
        F.element_at("documents", -1).alias("last_document"),
        F.array_join("documents", DOCUMENT_SEPARATOR).alias("documents"),
    )


def extract_word_positions(
    corpus: DataFrame, lines_per_block: int = LINES_PER_BLOCK
) -> DataFrame:
    """Return every `word` occurrence with its `file_path`, `line_no` and `word_no` within the file.

    `previous_word` and `next_word` are the adjacent words in the line, null at line boundaries.
    A long file is numbered in parallel, in blocks of `lines_per_block` line numbers.
    """
    lines = corpus.select(
        "file_path",
        "line_no",
        F.floor(F.col("line_no") / lines_per_block).alias("block"),
        tokenize("line").alias("words"),
    )
    # Materialize because numbering scans the lines twice: for the block totals and for the rows.
    lines = materialize(lines, "tokenized_lines")
    word_count = F.array_size("words")
    numbered = with_running_total(
        lines, ["file_path"], ["line_no"], last_word_no=word_count
    )
    return numbered.select("*", F.posexplode("words").alias("position", "word")).select(
        "word",
        "file_path",
        "line_no",
        (F.col("last_word_no") - word_count + F.col("position") + 1).alias("word_no"),
        F.get("words", F.col("position") - 1).alias("previous_word"),
        F.get("words", F.col("position") + 1).alias("next_word"),
    )


def compute_pair_bytes(postings: DataFrame) -> DataFrame:
    """Compute the size in bytes of each document's `word<TAB>1` and `word<TAB>document` lines.

    The sizes show the overhead of storing file names in an index and what deduplication saves.
    """
    word_bytes = F.octet_length("word").cast("long")
    count_line_bytes = word_bytes + len("\t1\n")
    index_line_bytes = word_bytes + F.octet_length("document") + len("\t\n")
    return postings.groupBy("document").agg(
        F.sum("occurrences").alias("pair_count"),
        F.sum(count_line_bytes * F.col("occurrences")).alias("count_bytes"),
        F.sum(index_line_bytes * F.col("occurrences")).alias("index_bytes"),
        F.count("*").alias("distinct_pairs"),
        F.sum(index_line_bytes).alias("distinct_bytes"),
    )
