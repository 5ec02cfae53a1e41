"""Check that corpus queries with a SQL equivalent return the same rows in Spark and DuckDB."""

import duckdb
import pytest

from factorloom.llm import queries, queries_sql
from factorloom.llm.hard_negatives import mine_hard_negatives
from tests.comparison import assert_same_rows


def every_tenth_s_negatives(spark, folder):
    embeddings_df = spark.read.parquet(f"{folder}/embeddings.parquet")
    return mine_hard_negatives(embeddings_df, embeddings_df.where("vec_id % 10 = 0"))


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.jaccard_components, queries_sql.JACCARD_COMPONENTS),
        (queries.benchmark_contamination, queries_sql.BENCHMARK_CONTAMINATION),
        (queries.nearest_embeddings, queries_sql.NEAREST_EMBEDDINGS),
        (
            every_tenth_s_negatives,
            queries_sql.hard_negatives_sql("embeddings", "vec_id % 10 = 0"),
        ),
    ],
    ids=["components", "contamination", "neighbours", "negatives"],
)
def test_query_matches_reference_sql(spark, tiny_market, query, statement):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "embeddings"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{tiny_market}/{name}.parquet'"
            )
        assert_same_rows(
            query(spark, tiny_market).toArrow(),
            connection.sql(statement).to_arrow_table(),
        )
