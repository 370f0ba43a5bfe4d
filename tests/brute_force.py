"""Load test tables as plain Python values to verify results that SQL cannot express."""

from collections import Counter, defaultdict

import pandas as pd

from quillmeter.queries import sql
from tests.support import database


def run_query(data_dir: str, query: str) -> pd.DataFrame:
    """Run a SQL query with the shared corpus and trip CTEs in scope."""
    relation = database(data_dir).sql(
        f"WITH {sql.CORPUS_CTES}, {sql.TRIPS_CTES} {query}"
    )
    return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def count_words_by_unit(
    data_dir: str, group_by: str = "document"
) -> dict[str | None, Counter]:
    """Return word counts grouped by the SQL expression `group_by`."""
    counts_by_key = defaultdict(Counter)
    for key, word, count in run_query(
        data_dir, f"SELECT {group_by}, word, count(*) FROM tokens GROUP BY ALL"
    ).itertuples(index=False):
        counts_by_key[key][word] = count
    return dict(counts_by_key)


def count_words(data_dir: str) -> Counter:
    """Count the occurrences of each word in the corpus."""
    return Counter(
        dict(run_query(data_dir, "SELECT * FROM counts").itertuples(index=False))
    )


def get_search_terms(data_dir: str) -> dict[int, set[str]]:
    """Map each saved search ID to its terms, omitting searches with no terms."""
    searches = run_query(
        data_dir, f"SELECT search_id, {sql.tokenize('search_text')} FROM saved_searches"
    )
    return {
        search_id: set(terms)
        for search_id, terms in searches.itertuples(index=False)
        if terms
    }
