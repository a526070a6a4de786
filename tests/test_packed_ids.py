"""Tests that client ID packing is compact for hex digests and lossless for all IDs."""

from propensa.functions.keys import with_packed_ids, with_unpacked_ids
from propensa.sources.tables import create_literal_df


def test_packed_ids_round_trip_without_collisions(spark):
    # These IDs are synthetic. Several would collide if decoded as hex.
    ids = [
        "0f" * 32,
        "0F" * 32,
        "61",
        "a",
        "0a",
        "00",
        "",
        "\x00",
        "\x01",
        "61\n",
        "é ü",
        None,
    ]
    df = create_literal_df(
        spark,
        [(client_id, client_id) for client_id in ids],
        "client_id string, original string",
    )
    packed_df = with_packed_ids(df)
    assert packed_df.select("client_id").distinct().count() == len(ids)
    assert (
        dict(packed_df.selectExpr("original", "octet_length(client_id)").collect())[
            ids[0]
        ]
        == 33
    )
    assert with_unpacked_ids(packed_df).collect() == df.collect()
