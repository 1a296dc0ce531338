"""Erasing customers and keying their tokens. The keys are made up for the tests."""

import hmac

import pytest

from mealmill.errors import TokenKeyError
from mealmill.functions.privacy import hmac_token
from mealmill.plans.ingest import ingest_files, ingest_orders
from mealmill.plans.load import load_batches
from mealmill.plans.personal_data import erase_customers, rekey_tokens
from mealmill.plans.recovery import reprocess_landing
from mealmill.plans.transform import transform_batches
from mealmill.session import create_small_df
from mealmill.sources.lake import Lake
from tests.support import (
    CURATED_ORDER,
    HEADER,
    ORDER,
    crashing_while_swapping,
    csv_line,
    curated_orders,
    write_inbox_files,
    evaluate,
    read_all_files,
    raw_orders,
    collect_rows,
    stored_orders,
    collect_values,
)

SECRET_KEY = "schlüssel"


def compute_hmac_token(key, text):
    return hmac.new(key.encode(), text.encode(), "sha256").hexdigest()[:16]


def requests(spark, *phones):
    return create_small_df(spark, [[phone] for phone in phones], "phone string")


def test_retrying_interrupted_erasure_removes_all_customer_pii(
    spark, lake, inbox, monkeypatch
):
    customer_pii = {"customer_name": "Zed Gone", "address": "7 Secret Row"}
    guest = {"phone": "0000000000", "order_timestamp": "2024-02-01 10:00:00"}
    customer_lines = [csv_line(**customer_pii), csv_line(**customer_pii, price=-1)]
    write_inbox_files(
        inbox,
        b1=[HEADER, *customer_lines, csv_line(order_id="B", phone=" 9000000002")],
        b2=[HEADER, csv_line(order_id="C", **guest)],
    )
    ingest_files(lake, inbox)
    reprocess_landing(lake)
    unaffected_files = lake.landing.read(["b2"]).inputFiles()
    erasure_requests = requests(
        spark, ORDER["phone"], ORDER["phone"], "9000000002", "0000000000", None
    )
    with crashing_while_swapping(monkeypatch, lake.landing):
        erase_customers(lake, erasure_requests)

    erase_customers(lake, erasure_requests)

    contents = read_all_files(lake.root)
    assert not any(
        x in contents for x in ("Zed", "Secret", ORDER["phone"], CURATED_ORDER["phone"])
    )
    assert collect_values(lake.landing.read(), "phone") == [
        None,
        " 9000000002",
        "0000000000",
    ]
    assert collect_rows(lake.quarantine.read(), "price", "reasons") == [(-1.0, "price")]
    for masked_store in lake.curated, lake.orders:
        assert collect_rows(
            masked_store.read(), "order_id", "customer_name", "city"
        ) == [
            ("B", "Ann ***", "Easton"),
            ("C", "Ann ***", "Easton"),
            ("ORD1", None, None),
        ]
    assert lake.landing.read(["b2"]).inputFiles() == unaffected_files


@pytest.mark.parametrize("key", [SECRET_KEY, "k" * 64, "k" * 65])
def test_hmac_token_matches_truncated_hmac_sha256(spark, key):
    tokens = evaluate(spark, lambda text: hmac_token(text, key), ["é1", "", None])
    assert tokens == [compute_hmac_token(key, "é1"), compute_hmac_token(key, ""), None]


def test_rekeying_is_idempotent_and_subsequent_jobs_require_key(
    spark, lake, monkeypatch
):
    lake.curated.replace(curated_orders(spark, {}, {}))
    lake.orders.rebuild(stored_orders(spark, {}, {}))
    keyed_lake = Lake(spark, lake.root, token_key=SECRET_KEY)
    for store in keyed_lake.curated, keyed_lake.orders:
        with crashing_while_swapping(monkeypatch, store):
            rekey_tokens(keyed_lake)
    with pytest.raises(TokenKeyError, match="being rekeyed"):
        load_batches(keyed_lake)

    rekey_tokens(keyed_lake)
    rekey_tokens(keyed_lake)
    ingest_orders(keyed_lake, raw_orders(spark, {"batch_id": "b2"}))
    transform_batches(keyed_lake)

    tokens = collect_values(lake.curated.read(), "phone") + collect_values(
        lake.orders.read(), "phone"
    )
    assert tokens == [compute_hmac_token(SECRET_KEY, CURATED_ORDER["phone"])] * 5
    assert not any(
        x in read_all_files(lake.root) for x in (CURATED_ORDER["phone"], SECRET_KEY)
    )
    for job, key in (transform_batches, None), (rekey_tokens, "another"):
        with pytest.raises(TokenKeyError):
            job(Lake(spark, lake.root, token_key=key))
    assert (
        erase_customers(keyed_lake, requests(spark, ORDER["phone"]))["warehouse"] == 2
    )
