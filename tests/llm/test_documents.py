from collections import Counter

from pyspark.sql.functions import spark_partition_id

from lendkit.llm.documents import look_up, text_digest
from lendkit.operators import joins
from tests.comparing import NO_AUTOMATIC_BROADCAST, settings
from tests.llm.corpora import has_clashing_columns, table, with_conflicting_columns


def test_lookup_salts_skewed_keys_when_too_large_to_broadcast(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROW_BYTES", -1)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 30)
    rows = [
        (doc_id, ("copied", None, f"text {doc_id}")[doc_id % 3])
        for doc_id in range(3000)
    ]
    docs_df = with_conflicting_columns(table(spark, rows))
    with settings(
        spark, {**NO_AUTOMATIC_BROADCAST, "spark.sql.adaptive.enabled": "false"}
    ):
        joined_df = look_up(
            docs_df, docs_df.groupBy(text_digest()).count(), "own", digest=text_digest()
        )
        result = joined_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row.own["count"] for row in result) == {1: 1000, 1000: 2000}
    assert max(Counter((row.text, row.task) for row in result).values()) < 500
    assert all(map(has_clashing_columns, result))
