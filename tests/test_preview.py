"""The preview sink prints schema and whole cells, and collects only n rows."""

from __future__ import annotations

from hostlens.sinks.preview import preview


def test_preview_prints_untruncated_rows(spark, capsys):
    long_text = "x" * 80
    df = spark.createDataFrame([(i, long_text) for i in range(50)], "n int, text string")
    preview(df, n=3)
    out = capsys.readouterr().out
    assert "|-- n: integer" in out and "|-- text: string" in out
    assert long_text in out
    assert "only showing top 3 rows" in out
