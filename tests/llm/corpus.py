"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
import re
from collections.abc import Hashable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.builders import create_df

# Column names that the operators use internally.
CLASHING_COLUMNS = "doc row place count kept key start name value shard cell draw group score grade host _salt a.b".split()


def generate_text(num_words: int, seed: int = 0) -> str:
    """Generate a sequence of random words that is unique to the seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices("abcdeéfg", k=rng.randint(2, 6))) for _ in range(num_words)
    )


def replace_word(text: str, index: int, replacement: str = "changed") -> str:
    words = text.split(" ")
    return " ".join([*words[:index], replacement, *words[index + 1 :]])


LONG_TEXT = generate_text(250_000, seed=99)

# Null and duplicate IDs, duplicate rows, and null, empty, blank and very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t"),
    (4, generate_text(80, 1)),
    (4, generate_text(80, 1)),
    (4, generate_text(80, 2)),
    (None, generate_text(80, 1)),
    (None, generate_text(80, 3)),
    (-5, "\x00 \U0001f600 <|endoftext|>"),
    (6, LONG_TEXT),
    (2**63 - 1, LONG_TEXT),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_df(spark, "doc_id bigint, text string", rows)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: create_map(lit(name), lit(None).cast("int"))
            for name in CLASHING_COLUMNS
        }
    )


def ascii_lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def make_shingles(text: str | None, size: int) -> list[str]:
    words = re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))
    return [
        " ".join(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    ]


def groups(edges: Iterable[tuple[Hashable, Hashable]]) -> set[frozenset]:
    """Return the connected components of an edge list as sets of nodes."""
    component_by_node: dict[Hashable, set] = {}
    for a, b in edges:
        larger, smaller = sorted(
            (
                component_by_node.setdefault(a, {a}),
                component_by_node.setdefault(b, {b}),
            ),
            key=len,
            reverse=True,
        )
        if larger is not smaller:
            larger |= smaller
            component_by_node |= dict.fromkeys(smaller, larger)
    return {
        frozenset(nodes)
        for nodes in {id(nodes): nodes for nodes in component_by_node.values()}.values()
    }
