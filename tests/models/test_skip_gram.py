from tabflow.models import skip_gram


def test_vocabulary_is_broadcast_to_avoid_shuffling_events(
    spark, settings, monkeypatch, capsys
):
    context_pairs = skip_gram.context_pairs

    def explain_and_build_pairs(indexed_df, *args):
        indexed_df.explain()
        return context_pairs(indexed_df, *args)

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(skip_gram, "context_pairs", explain_and_build_pairs)
    events = spark.range(200).selectExpr("id % 7 AS ip", "id % 5 AS app", "id AS at")
    assert (
        skip_gram.sequence_embeddings(events, "ip", "app", "at", epochs=1).count() == 5
    )
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "Exchange hashpartitioning" not in plan
