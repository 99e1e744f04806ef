import pytest

from campusmeter.llm.frames import BATCH_BYTES_SETTING, CHUNK_BYTES, map_batches


@pytest.mark.parametrize(
    ("chosen", "expected"), [(None, 2 * CHUNK_BYTES), ("5m", 5 << 20)]
)
def test_uses_small_batch_size_unless_session_config_overrides_it(
    spark, chosen, expected
):
    session = spark.newSession()
    if chosen:
        session.conf.set(BATCH_BYTES_SETTING, chosen)
    texts_df = session.range(0, 1000, 1, 1).selectExpr("repeat('a', 10000) AS text")
    sizes_df = map_batches(
        texts_df,
        lambda batches: ({"size": [batch.nbytes]} for batch in batches),
        "size long",
    )
    assert max(row.size for row in sizes_df.collect()) == pytest.approx(
        expected, rel=0.05
    )
