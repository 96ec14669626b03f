"""Small test corpora and shared helpers. All words and texts are synthetic."""

import os
import random
from collections import Counter

import pyarrow as pa

_SYLLABLES = {
    "aa": "ba be bo da de do ga ge go la le lo ma me mo na ne no".split(),
    "bb": "ki ku pi pu si su ti tu vi vu zi zu krä stü fri".split(),
    "cc": "жа ше чо ды лю мя ро ви ку не".split(),
}

#: Edge-case inputs for which every operator must return a well-defined result.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "\n\n\n",
    "x",
    "12 345 !!! ???",
    "İstanbul STRASSE ẞ Σίσυφος 日本語のテキスト 🙂🙂 e\u0301 \xa0\u2003 end",
    "nul\x00inside and <|endoftext|> and it's\r\nCR LF\r\n",
    "y" * 70_000,
    "again and " * 3000,
]


def generate_text(seed, num_words, lang="aa"):
    """Generate ``num_words`` random words in a synthetic language."""
    rng = random.Random(seed)
    syllables = _SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(num_words)
    )


def documents(spark, texts, ids=None, langs=None):
    """Create a documents DataFrame with three partitions. ``ids`` defaults to 0, 1, 2, ..."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.array(langs or ["aa"] * len(texts), pa.string()),
    }
    return spark.createDataFrame(pa.table(columns)).repartition(3)


def with_clashing_columns(docs_df):
    """Add columns whose names collide with the operators' internal column names."""
    names = "doc id version item hood lines words ids length language main host n_items a.b".split()
    return docs_df.selectExpr("*", *(f"'extra' AS `{name}`" for name in names))


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset of tuples."""
    return Counter(map(tuple, rows.collect() if hasattr(rows, "collect") else rows))


def get_sample_folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


def components(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}


def levenshtein(pattern, text, anywhere=False):
    """Compute edit distance with the full DP table; if ``anywhere``, to the closest substring."""
    row = [0 if anywhere else j for j in range(len(text) + 1)]
    for i, pattern_char in enumerate(pattern, 1):
        prev_row, row = row, [i]
        for j, text_char in enumerate(text):
            row.append(
                min(
                    prev_row[j] + (pattern_char != text_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return min(row) if anywhere else row[-1]
