"""Helpers for building small test corpora. All words are synthetic."""

import random
import re

DOCUMENT_SCHEMA = "doc_id bigint, text string"
# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "variant position start stop line lines high low ids count size tokens node component original copies bucket "
    "slice language votes toxic term is_link a b part turns messages cell vector links x.y"
).split()


def random_words(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnop"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def table(spark, rows, schema=DOCUMENT_SCHEMA, partitions=3):
    """Create a DataFrame from ``rows``, adding a string column for each missing name in ``COLLIDING_COLUMNS``."""
    df = spark.createDataFrame(rows, schema).coalesce(partitions)
    return df.selectExpr(
        "*",
        *[
            f"'extra' AS `{name}`"
            for name in COLLIDING_COLUMNS
            if name not in df.columns
        ],
    )


def assert_extra_columns_preserved(rows):
    assert {row[name] for row in rows for name in COLLIDING_COLUMNS} == {"extra"}


def connected_components(ids, edges):
    """Map each id to the smallest id in its connected component."""
    components = {node: {node} for node in ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
