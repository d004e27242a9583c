"""Synthetic documents, and edge-case rows that every operator must handle."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu".split()
# Column names that the operators use internally, plus two that need quoting.
_CLASHING_COLUMNS = (
    "row doc key size score kept node salt origin epoch epochs host template bands order place "
    "conv leaf block lane rank category Licences N_Words start ids a.b a`b"
).split()


def table(spark, schema, rows, partitions=3):
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema)).coalesce(
        partitions
    )


def documents(spark, texts, partitions=3):
    """Build a documents DataFrame from texts, numbered from 0, or ``(doc_id, text[, source])``."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(texts)
    ]
    records = [
        (i, text, "en", *(rest or ["web"]), len(text or "")) for i, text, *rest in rows
    ]
    return table(spark, DOCUMENTS_SCHEMA, records, partitions)


def with_clashing_columns(df):
    return df.select("*", *(lit("extra").alias(name) for name in _CLASHING_COLUMNS))


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed, n_words=120):
    """Generate sentences of random synthetic words, a few sentences per line."""
    rng, parts = Random(seed), []
    for pos in range(1, n_words + 1):
        word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        ends_sentence = pos % 9 == 0 or pos == n_words
        parts += [
            word.title() if pos % 9 == 1 else word,
            "." * ends_sentence,
            " \n"[pos % 36 == 0],
        ]
    return "".join(parts[:-1])


def edge_case_rows():
    """Return rows with nulls in each column, empty, blank and very long texts, and duplicates."""
    return [
        (1, None, "web"),
        (2, "", None),
        (3, " \t\n\v\f\r", "web"),
        (None, prose(4), "books"),
        (5, prose(5), None),
        (5, prose(5), None),
        (5, prose(6), "web"),
        (-(2**63), "one", ""),
        (2**63 - 1, "Ünï cödé 漢字 🙂 a\x00b c\x1fd é", "web"),
        (9, prose(9, 60_000), "books"),
    ]
