"""Shared SQL fragments for the DuckDB reference queries that define each query's expected result.

The reference queries are written for clarity, not for scale, and share no logic with the Spark code.
"""

FOLDED = r"""list_filter(
    regexp_extract_all(translate({lower}, 'áéíóúü', 'aeiouu'), '[\pL\pN_]+'),
    lambda w: regexp_full_match(w, '[a-zñ]+'))"""
LETTERS_CASED = (
    "list_transform(regexp_extract_all({text}, '[a-zA-ZñÑ]+'), lambda w: lower(w))"
)
TOKENIZERS = {
    "folded": FOLDED,
    "letters_cased": LETTERS_CASED,
    "letters": "regexp_extract_all({lower}, '[a-zñ]+')",
    "alnum": "regexp_extract_all({lower}, '[a-z0-9]+')",
}


def tokenize(text: str, tokenizer: str = "folded") -> str:
    """Return SQL that tokenizes `text` into a list of words."""
    # DuckDB lowercases one character at a time, but the dotted capital I must map to two.
    lowercased = f"lower(replace({text}, chr(304), 'i' || chr(775)))"
    return TOKENIZERS[tokenizer].format(text=text, lower=lowercased)


def seconds(text: str) -> str:
    """Return SQL that parses the first ten characters of `text` as an integer (null if invalid)."""
    prefix = f"left({text}, 10)"
    return f"CASE WHEN regexp_full_match({prefix}, ' *[+-]?[0-9]+ *') THEN trim({prefix})::BIGINT END"


def truncate_epoch_to_seconds(text: str) -> str:
    """Return SQL that drops the 3, 6 or 9 sub-second digits from an epoch of 11 to 19 digits."""
    return rf"regexp_replace({text}, '^([0-9]{{8,10}})([0-9]{{3}}){{1,3}}$', '\1')"


def format_timestamp(epoch_seconds: str) -> str:
    """Return SQL that formats epoch seconds as a timestamp string."""
    return f"strftime(make_timestamp(({epoch_seconds})::BIGINT * 1000000), '%Y-%m-%d %H:%M:%S')"


def to_decimal(column: str) -> str:
    """Return SQL that casts a double column to decimal."""
    return f"{column}::DECIMAL(28, 6)"


def round_quotient(numerator: str, denominator: str) -> str:
    """Return SQL that rounds a positive quotient half up to two decimals using exact arithmetic."""
    scaled_numerator = f"(({numerator}) * 1000000)::HUGEINT"
    return f"(({scaled_numerator} + 5000 * {denominator}) // nullif(10000 * {denominator}, 0)) / 100"


def strip_whitespace(text: str) -> str:
    """Return SQL that strips leading and trailing Unicode whitespace from `text`."""
    whitespace = r"[\t-\r\x{85}\pZ]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


DOCUMENT = "coalesce(regexp_extract(file_path, '[^/]*$'), 'documento_desconocido')"

# CTEs over book_lines: lines, tokens, counts and postings.
CORPUS_CTES = f"""
lines AS (SELECT *, {DOCUMENT} AS document, {tokenize("line_text")} AS words FROM book_lines),
tokens AS (
    SELECT file_path, document, line_no, unnest(words) AS word,
           generate_subscripts(words, 1) AS position
    FROM lines),
counts AS (SELECT word, count(*) AS total FROM tokens GROUP BY word),
postings AS (
    SELECT word, document, count(*) AS occurrences,
           count(*) OVER (PARTITION BY word) AS document_count
    FROM tokens GROUP BY word, document)"""

# The latest file drop for each path, excluding hidden files.
LATEST_DROPS_CTES = f"""
latest_drops AS (
    SELECT file_path, content FROM file_drops
    WHERE left({DOCUMENT}, 1) NOT IN ('_', '.')
    QUALIFY row_number() OVER (
        PARTITION BY file_path ORDER BY dropped_at DESC, drop_id DESC) = 1)"""


def valid_trips(table: str) -> str:
    """Return a subquery of valid trips with parsed timestamps and decimal `amount` and `miles`."""
    return f"""(
    SELECT *, vendorid AS vendor_id,
           {seconds("tpep_pickup_datetime")} AS pickup_second,
           {seconds("tpep_dropoff_datetime")} AS dropoff_second,
           dropoff_second - pickup_second AS duration_seconds,
           {format_timestamp("pickup_second")} AS pickup_time,
           {format_timestamp("dropoff_second")} AS dropoff_time,
           pickup_time[:4] AS year, pickup_time[6:7] AS month,
           pickup_time[:10]::DATE AS pickup_date, pickup_time[12:13]::INTEGER AS pickup_hour,
           {to_decimal("total_amount")} AS amount, {to_decimal("trip_distance")} AS miles
    FROM {table}
    WHERE tpep_pickup_datetime IS NOT NULL AND trip_distance > 0 AND total_amount > 0)"""


# CTEs over raw_trips: valid trips and their plausible subset.
TRIPS_CTES = f"""
trips AS {valid_trips("raw_trips")},
plausible AS (
    SELECT * FROM trips
    WHERE duration_seconds BETWEEN 1 AND 21600 AND duration_seconds >= 36 * trip_distance)"""

CURATED_COLUMNS = """vendor_id, pickup_time, dropoff_time, passenger_count, trip_distance,
    payment_type, total_amount, pickup_hour, year, month"""
TRIPS_AND_REVENUE = "count(*) AS trips, sum(amount)::DOUBLE AS revenue"
