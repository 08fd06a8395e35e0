"""Small synthetic corpora for tests."""

import random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

SYLLABLES = {
    "en": ["th", "er", "on", "ing", "wh", "ea", "st", "ou", "ly", "nd", "ha", "re"],
    "de": ["sch", "ein", "ung", "ge", "keit", "ü", "pf", "tz", "ver", "ß", "ach", "ie"],
    "ru": ["ст", "но", "ов", "ра", "ни", "ко", "ль", "ы", "же", "пр", "ая", "ть"],
}

# Column names that collide with the operators' output or temporary columns.
CLASHING_COLUMNS = [
    *(
        "score",
        "lang_pred",
        "cues",
        "n_links",
        "class_id",
        "component_id",
        "kept",
        "licenses",
        "matches",
        "n_words",
    ),
    *(
        "n_removed_lines",
        "size",
        "copies",
        "rate",
        "target",
        "row",
        "id",
        "digest",
        "node",
        "hash",
        "place",
        "shard",
    ),
    *(
        "document",
        "sequence_id",
        "offset",
        "piece",
        "salt",
        "count",
        "work",
        "_______work",
        "a.b c",
    ),
]


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def random_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(words(rng, num_words, lang))


def documents(spark: SparkSession, rows, partitions: int = 3) -> DataFrame:
    """Build a documents DataFrame from tuples of leading column values. The remaining columns are null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).repartition(partitions)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("extra")))


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank, unusual and very long texts, other null columns, and duplicate IDs and rows."""
    rng = random.Random(99)
    duplicate_text, null_id_text = (
        "\n".join(random_text(rng, 12) for _ in range(6)) for _ in range(2)
    )
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c\n",
        "12 345 ... !?",
        "one",
        "naïve café   日本語 🙂🙂  two  spaces \n\n<|endoftext|> it's\x00 end ",
        "x" * 30_000,
        "ha " * 20_000,
        "\n".join(random_text(rng, 20) for _ in range(1500)),
    ]
    return [
        *((first_id + i, text, None, None) for i, text in enumerate(texts)),
        (first_id + 100, duplicate_text, "en", "web"),
        (first_id + 100, duplicate_text, "en", "web"),
        (first_id + 100, random_text(rng, 70), "en", "web"),
        (None, null_id_text, "en", None),
        (first_id + 101, null_id_text, None, "web"),
        (None, None, None, None),
    ]


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as tuples in a deterministic order."""
    return sort_rows(
        tuple(row.values()) for row in df.select(*columns).toArrow().to_pylist()
    )


def sort_rows(rows) -> list:
    return sorted(rows, key=repr)


def reference_components(ids: list, is_linked) -> list[tuple]:
    """Compute connected components by brute force, returning (ID, degree, minimum ID in component) per row.

    `is_linked(i, j)` returns whether the rows at indices `i` and `j` share an edge.
    """
    nodes = range(len(ids))
    neighbours = [
        {other for other in nodes if other != node and is_linked(node, other)}
        for node in nodes
    ]
    result = []
    for node in nodes:
        visited, frontier = {node}, {node}
        while frontier:
            frontier = (
                set().union(*(neighbours[member] for member in frontier)) - visited
            )
            visited |= frontier
        component_id = min(
            (ids[member] for member in visited if ids[member] is not None), default=None
        )
        result.append((ids[node], len(neighbours[node]), component_id))
    return sort_rows(result)
