"""Small synthetic corpora and edge-case rows that every operator must handle."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from tokenizers import Tokenizer

from alertloom.llm.queries import get_tokenizer_path
from alertloom.sources.tables import table_path
from tests.support import make_arrow_table, make_dataframe

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "embeddings": "vec_id bigint, embedding array<float>",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

# Names that the operators use for their own intermediate columns, and one that needs quoting.
CONFLICTING_COLUMN_NAMES = [
    *"row_key position line words shingle cell bits found node component range place".split(),
    *"draw trusted count score line_counts_loss contaminated_key Start a.b".split(),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "one",
    "...!?",
    "  Leading and trailing \t\r\n",
    "It's they'll WE'VE 12345 3.14, e.g.,so.",
    "Ünïcödé ΟΔΟΣ İstanbul ǅ ß e\u0301 \u0301 中文，标点。 👩\u200d👩\u200d👧 \x00\x1c\x7f",
    "wide\u00a0 spaces\u2003\n\u3000 next\x85 line \u1680  \u205f\tend\u00a0",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "x" * 5_000,
]


def generate_words(count, seed, syllables="ka to mi ra ne su lo pi da ve gu shi"):
    rng = random.Random(seed)
    choices = syllables.split()
    return ["".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(count)]


def generate_prose(count, seed, **kwargs):
    words = generate_words(count, seed, **kwargs)
    sentences = (words[start : start + 9] for start in range(0, count, 9))
    return " ".join(" ".join(sentence).capitalize() + "." for sentence in sentences)


def make_edge_case_rows():
    """Return (doc_id, text) rows: edge-case and long texts, duplicate rows and ids, null ids."""
    text_a = generate_prose(40, seed=1)
    text_b = generate_prose(40, seed=2)
    return [
        *enumerate(EDGE_CASE_TEXTS, start=-3),
        (50, generate_prose(60_000, seed=3)),
        *[(60, text_a)] * 2,
        (60, text_b),
        (None, text_a),
        (None, None),
        (2**63 - 1, text_b),
    ]


def documents(spark, rows, num_partitions=3):
    """Build a DataFrame from (doc_id, text) pairs, adding columns with conflicting names."""
    df = make_dataframe(
        spark, "doc_id bigint, text string", [{"doc_id": i, "text": t} for i, t in rows]
    )
    extra_columns = [f"'extra' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    return df.repartition(num_partitions).selectExpr("*", *extra_columns)


def assert_extra_columns_unchanged(rows):
    assert {row[name] for row in rows for name in CONFLICTING_COLUMN_NAMES} == {"extra"}


def write_corpus(data_dir, **tables):
    """Write the corpus tables to ``data_dir`` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name, schema in TABLES.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])),
            table_path(str(data_dir), name),
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    with duckdb.connect() as conn:
        for name in TABLES:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{table_path(data_dir, name)}'"
            )
        return conn.sql(sql).to_arrow_table().to_pylist()


def get_reference_token_ids(tokenizer_name, texts):
    """Encode each text in full with the ``tokenizers`` library and return its token ids."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(tokenizer_name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def sort_by_id(rows):
    return sorted(
        rows, key=lambda row: (row[0] is None, row[0], (row[1] or "").encode())
    )
