import random

import pytest

from mentionrank.defaults import COUNTS_URL
from mentionrank.operators.packing import chunk_isbns, pack_queries, pack_requests
from mentionrank.operators.request_queue import explode_packs
from tests.brute_force import greedy_packs
from tests.helpers import assert_same_rows, rows_of


def make_keys(lengths):
    return [str(i).ljust(length, "é") for i, length in enumerate(lengths)]


@pytest.mark.parametrize(
    ("keys", "max_length", "block_size"),
    [
        pytest.param(
            make_keys([44] * 12), 512, 256, id="overflowing key opens the next pack"
        ),
        pytest.param(
            make_keys([511, 512, 503, 1, 502, 1]), 512, 256, id="lengths at the limit"
        ),
        pytest.param(
            make_keys([44] * 700), 512, 16, id="equal lengths never fall back in step"
        ),
        pytest.param(make_keys([3] * 200), 512, 4, id="one pack spans many blocks"),
        pytest.param(
            make_keys(random.Random(0).choices(range(3, 70), k=900)),
            64,
            7,
            id="deep tree",
        ),
    ],
)
def test_packing_matches_sequential_greedy_algorithm(
    large, keys, max_length, block_size
):
    df = large.createDataFrame(list(enumerate(keys))[::-1], "place int, query string")
    requests_df = pack_requests(
        pack_queries(df, ["place"], max_length, block_size)
    ).checkpoint()
    expected_packs = greedy_packs(keys, max_length)
    assert_same_rows(
        requests_df,
        [
            (
                pack_id,
                COUNTS_URL + "%20OR%20".join(pack),
                len(pack),
                *divmod(pack_id, 10),
            )
            for pack_id, pack in enumerate(expected_packs)
        ],
    )
    assert_same_rows(
        explode_packs(requests_df).select("request_url"),
        [(COUNTS_URL + key,) for key in keys if len(key) < max_length],
    )


def test_only_last_isbn_chunk_is_partial(large):
    isbns_df = large.range(2500).selectExpr("lpad(id, 10, '0') AS isbn")
    chunks = sorted(rows_of(chunk_isbns(isbns_df)))
    assert [chunk[:2] for chunk in chunks] == [(0, 1000), (1, 1000), (2, 500)]
    joined_isbns = ",".join(payload.removeprefix("isbns=") for *_, payload in chunks)
    assert joined_isbns.split(",") == [f"{i:010d}" for i in range(2500)]
