"""Tests for fallback matching, validated against brute-force results and known pairs with masked refs."""

import itertools
import random
from collections import Counter, defaultdict
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tallyhouse.plans import matching, matching_sql
from tests.support import (
    assert_equals_sql,
    timestamp_at,
    counted_shuffles,
    make_status_event,
    make_statement_line,
    order,
    collect_sorted_rows,
    run_sql,
    write_tables,
)


def test_mistyped_ref_matches_equal_brute_force_for_short_repetitive_refs(
    spark, tmp_path
):
    rng = random.Random(5)

    # The mistyped refs are synthetic.
    def random_ref(alphabet):
        return "".join(rng.choices(alphabet, k=rng.randrange(5)))

    orders = [
        order(
            n,
            channel_ref=random_ref("AB🛒"),
            created_at=timestamp_at(days=rng.randrange(4)),
        )
        for n in range(300)
    ]
    lines = [
        make_statement_line(n, random_ref("ab🛒 ") + " ", days=rng.randrange(4))
        for n in range(300)
    ]
    data_dir = write_tables(tmp_path, payment_order=orders, channel_statement=lines)
    assert_equals_sql(
        matching.mistyped_ref_matches(spark, data_dir),
        matching_sql.MISTYPED_REF_MATCHES_SQL,
        data_dir,
    )


def test_amount_matching_equals_reference_sql_for_many_equal_amounts(
    spark, tmp_path, as_if_large
):
    rng = random.Random(5)
    orders = [
        order(
            n, created_at=timestamp_at(rng.randrange(3), rng.choice([0, 0, 0, 1, 2, 5]))
        )
        for n in range(300)
    ]
    lines = [make_statement_line(n, None, days=rng.randrange(8)) for n in range(300)]
    data_dir = write_tables(tmp_path, payment_order=orders, channel_statement=lines)

    pairs_df = matching.amount_based_matching(spark, data_dir)
    assert_equals_sql(pairs_df, matching_sql.AMOUNT_BASED_MATCHING_SQL, data_dir)
    assert set(collect_sorted_rows(pairs_df, "day_gap")) == {(0,), (1,), (2,), (3,)}


def test_netted_line_matches_contiguous_batch_from_one_merchant(
    spark, tmp_path, as_if_large
):
    amounts = {1: "1", 2: "2", 3: "4", 4: "8", 5: "16", 6: "32", 7: "64", 8: "128"}
    orders = [
        order(number, amount, created_at=timestamp_at(number))
        for number, amount in amounts.items()
    ]
    orders += [order(9, "96", merchant_id="M-2")]
    orders += [order(number, "1000", merchant_id="M-3") for number in range(100, 400)]
    lines = [
        make_statement_line(1, "CH_5", "16"),
        make_statement_line(2, None, "7"),
        make_statement_line(3, None, "12"),
        make_statement_line(4, None, "40"),
        make_statement_line(5, None, "96"),
        make_statement_line(6, None, "192", days=1),
        make_statement_line(7, None, "300000"),
        make_statement_line(8, None, "3", days=2),
    ]
    matches_df = matching.netted_line_matching(
        spark, write_tables(tmp_path, payment_order=orders, channel_statement=lines)
    )

    # Line 3 would share an order with line 2, line 4 would skip a settled order, line 5 matches a single order, and
    # line 8 arrives two days late.
    expected = [
        (2, 1),
        (2, 2),
        (2, 3),
        (6, 7),
        (6, 8),
        *[(7, number) for number in range(100, 400)],
    ]
    assert collect_sorted_rows(matches_df, "line_id", "order_id") == expected


def test_netted_matching_finds_interior_batch_and_uses_next_candidate_on_conflict(
    spark, tmp_path
):
    amounts_by_merchant = {
        "M-1": ["1", "20", "300", "4000"],
        "M-2": ["6", "7", "8"],
        "M-3": ["50", "50", "50", "50"],
    }
    merchant_amounts = [
        (merchant, amount)
        for merchant, amounts in amounts_by_merchant.items()
        for amount in amounts
    ]
    orders = [
        order(number, amount, merchant_id=merchant)
        for number, (merchant, amount) in enumerate(merchant_amounts)
    ]
    lines = [
        make_statement_line(1, None, "21"),
        make_statement_line(2, None, "320"),
        make_statement_line(3, None, "100"),
        make_statement_line(4, None, "100"),
    ]

    matches_df = matching.netted_line_matching(
        spark, write_tables(tmp_path, payment_order=orders, channel_statement=lines)
    )

    expected = [(1, 4), (1, 5), (1, 6), (2, 1), (2, 2), (3, 7), (3, 8), (4, 9), (4, 10)]
    assert collect_sorted_rows(matches_df, "line_id", "order_id") == expected


@pytest.fixture
def sweeps(monkeypatch):
    """Spy on `_sweep_zones` and return a list that records one entry per allocation round."""
    calls, sweep_zones = [], matching._sweep_zones
    monkeypatch.setattr(
        matching, "_sweep_zones", lambda *args: calls.append(None) or sweep_zones(*args)
    )
    return calls


def test_200_distinct_lines_match_equal_amount_orders_in_one_round(
    spark, tmp_path, sweeps
):
    sizes = range(2, 202)
    orders = [order(number) for number in range(sum(sizes))]
    lines = [make_statement_line(size, None, str(10 * size)) for size in sizes]

    matches_df = matching.netted_line_matching(
        spark, write_tables(tmp_path, payment_order=orders, channel_statement=lines)
    )

    # The line with the largest batch has the fewest candidates, so it is allocated first.
    assert collect_sorted_rows(matches_df, "order_id", "line_id") == list(
        enumerate(size for size in sizes[::-1] for _ in range(size))
    )
    assert len(sweeps) == 1


def test_batches_in_long_equal_amount_run_are_counted_without_materializing(
    spark, tmp_path, monkeypatch
):
    results, find_offers = [], matching._find_offers
    monkeypatch.setattr(
        matching,
        "_find_offers",
        lambda *args: results.append(find_offers(*args)) or results[-1],
    )
    orders = [order(number) for number in range(3000)]
    lines = [make_statement_line(size, None, str(10 * size)) for size in range(2, 52)]

    matches_df = matching.netted_line_matching(
        spark, write_tables(tmp_path, payment_order=orders, channel_statement=lines)
    )

    [(candidates_df, batches_df, zones_df)] = results
    assert (candidates_df.count(), batches_df.count(), zones_df.count()) == (50, 0, 1)
    assert set(collect_sorted_rows(matches_df, "line_id", "candidate_sets")) == {
        (size, 3001 - size) for size in range(2, 52)
    }


@pytest.mark.parametrize("min_packed_places", [1, 1000], ids=["packed", "listed"])
def test_candidate_counts_include_every_batch_matching_a_line_amount(
    spark, tmp_path, monkeypatch, min_packed_places
):
    class CandidatesCaptured(Exception):
        pass

    def capture_candidates(candidates_df, *_, **__):
        raise CandidatesCaptured(
            collect_sorted_rows(
                candidates_df,
                "line_amount",
                "day_gap",
                "zone",
                "is_single",
                "sets",
                "fewest",
            )
        )

    overrides = {
        "ZONE_PLACES": 16,
        "AMOUNTS_PER_SEARCH": 3,
        "LOOKUPS_AT_ONCE": 20,
        "_place_claims": capture_candidates,
    }
    for name, value in {**overrides, "MIN_PACKED_PLACES": min_packed_places}.items():
        monkeypatch.setattr(matching, name, value)
    rng = random.Random(5)
    large_amount = Decimal("999999999999000")
    amounts = [Decimal(rng.choice(["0.0001", "10", "10", "20"])) for _ in range(90)]
    amounts[40] = large_amount
    totals = [
        large_amount + 10,
        *map(Decimal, "0.0001 10 20 30 30.0001 70 150 250.0005 3 0 -10".split()),
    ]
    orders = [order(number, str(amount)) for number, amount in enumerate(amounts)]
    lines = [
        make_statement_line(number, None, str(total), days=number % 2)
        for number, total in enumerate(totals)
    ]

    with pytest.raises(CandidatesCaptured) as exc_info:
        matching.netted_line_matching(
            spark, write_tables(tmp_path, payment_order=orders, channel_statement=lines)
        )

    sizes_by_key = defaultdict(list)
    for start, end in itertools.combinations(range(len(amounts) + 1), 2):
        if (total := sum(amounts[start:end])) in totals:
            sizes_by_key[
                total, totals.index(total) % 2, start // 16 * 16 + 1, end - start == 1
            ].append(end - start)
    assert exc_info.value.args[0] == sorted(
        (*key, len(sizes), min(sizes)) for key, sizes in sizes_by_key.items()
    )


def test_allocation_across_many_zones_and_merchants_converges_in_few_rounds(
    spark, tmp_path, sweeps, monkeypatch
):
    monkeypatch.setattr(matching, "ZONE_PLACES", 32)
    rng = random.Random(5)
    orders = [
        order(n, rng.choice(["10", "20"]), merchant_id=f"M-{max(n // 60, 20)}")
        for n in range(3000)
    ]
    lines = [
        make_statement_line(number, None, str(30 + number % 12 * 10))
        for number in range(200)
    ]

    matches_df = matching.netted_line_matching(
        spark, write_tables(tmp_path, payment_order=orders, channel_statement=lines)
    )

    matches_df = matches_df.toPandas()
    by_line = matches_df.groupby("line_id")
    assert len(by_line) == 200 and matches_df.order_id.is_unique and len(sweeps) <= 5
    assert by_line.order_amount.sum().equals(by_line.line_amount.first())
    assert (by_line.order_id.max() - by_line.order_id.min() + 1).equals(
        by_line.order_count.first()
    )


@pytest.mark.parametrize(
    "zone_places", [32_768, 4], ids=["one zone", "batches across zones"]
)
def test_unmatched_lines_have_no_available_candidate_batch(
    spark, tmp_path, monkeypatch, zone_places
):
    monkeypatch.setattr(matching, "ZONE_PLACES", zone_places)
    rng = random.Random(5)
    amounts = [rng.randrange(1, 400) for _ in range(60)]
    totals = [rng.randrange(400, 1500) for _ in range(25)]
    orders = [order(number, str(amount)) for number, amount in enumerate(amounts)]
    lines = [
        make_statement_line(number, None, str(total))
        for number, total in enumerate(totals)
    ]

    matches_df = matching.netted_line_matching(
        spark, write_tables(tmp_path, payment_order=orders, channel_statement=lines)
    )

    line_by_order = dict(collect_sorted_rows(matches_df, "order_id", "line_id"))
    assert len(line_by_order) == matches_df.count() > 0
    batches = [range(start, end) for start in range(60) for end in range(start + 1, 61)]
    for number, total in enumerate(totals):
        assignments = [
            {line_by_order.get(order_id) for order_id in batch}
            for batch in batches
            if sum(amounts[batch.start : batch.stop]) == total
        ]
        assert (
            {number} in assignments
            if number in line_by_order.values()
            else {None} not in assignments
        )


def test_finds_all_randomly_netted_batches(spark, tmp_path):
    rng = random.Random(5)
    orders, lines, expected = [], [], []
    for line_id in range(600):
        merchant, days = f"M-{rng.randrange(5)}", rng.randrange(3)
        batch = [
            order(
                number,
                f"{rng.uniform(1, 5000):.4f}",
                merchant_id=merchant,
                created_at=timestamp_at(number, days),
            )
            for number in range(
                len(orders), len(orders) + rng.choice([1, 1, 1, 1, 2, 3, 12])
            )
        ]
        orders += batch
        ref = (
            batch[0]["channel_ref"] if len(batch) == 1 and rng.random() < 0.8 else None
        )
        lines.append(
            make_statement_line(line_id, ref, sum(row["amount"] for row in batch), days)
        )
        if len(batch) > 1:
            expected += [(line_id, row["id"]) for row in batch]

    matches_df = matching.netted_line_matching(
        spark, write_tables(tmp_path, payment_order=orders, channel_statement=lines)
    )
    assert collect_sorted_rows(matches_df, "line_id", "order_id") == sorted(expected)


def test_sample_netted_matches_balance_and_share_no_orders(spark, large_sample_dir):
    matches_df = matching.netted_line_matching(spark, large_sample_dir).toPandas()
    by_line = matches_df.groupby("line_id")

    assert len(by_line) >= 31 and matches_df.order_id.is_unique
    assert by_line.order_amount.sum().equals(by_line.line_amount.first())


def test_each_pass_matches_only_previously_unmatched_items(spark, tmp_path):
    orders = [
        order(1),
        order(2, "20", channel_ref="CH_ABCDEF"),
        order(3, "3"),
        order(4, "4"),
        order(5, "20"),
    ]
    orders += [
        order(6, "60", channel_ref="CH_XY1"),
        order(7, "60", channel_ref="CH_XY2"),
        order(8, status="FAILED"),
    ]
    lines = [
        make_statement_line(11, "CH_1", "4"),
        make_statement_line(10, "CH_1", "6", days=9),
        make_statement_line(12, "ch_abcdef", "20"),
        make_statement_line(13, None, "7"),
    ]
    lines += [
        make_statement_line(14, None, "20", days=3),
        make_statement_line(15, "CH_XY", "60", days=-1),
        make_statement_line(16, None, status="FAILED"),
    ]
    data_dir = write_tables(tmp_path, payment_order=orders, channel_statement=lines)

    assert collect_sorted_rows(
        matching.multi_pass_reconciliation(spark, data_dir),
        "match_id",
        "item_id",
        "method",
    ) == [
        *[(None, item_id, "OPEN") for item_id in (6, 7, 15)],
        *[(10, item_id, "REF") for item_id in (1, 10, 11)],
        *[(12, item_id, "MISTYPED_REF") for item_id in (2, 12)],
        *[(13, item_id, "NETTED") for item_id in (3, 4, 13)],
        *[(14, item_id, "AMOUNT") for item_id in (5, 14)],
    ]


def test_successful_sample_rows_appear_once_and_all_matches_balance(spark, sample_dir):
    items = collect_sorted_rows(
        matching.multi_pass_reconciliation(spark, sample_dir),
        "side",
        "item_id",
        "amount",
        "match_id",
    )
    successful_rows_sql = """SELECT 'ORDER' AS side, id, amount FROM payment_order WHERE status = 'SUCCESS'
        UNION ALL SELECT 'LINE', line_id, amount FROM channel_statement WHERE status = 'SUCCESS'"""
    assert [item[:3] for item in items] == collect_sorted_rows(
        run_sql(successful_rows_sql, sample_dir)
    )

    balances = Counter()
    for side, _, amount, match_id in items:
        balances[match_id] += amount if side == "ORDER" else -amount
    assert not any(
        balance for match_id, balance in balances.items() if match_id is not None
    )


def test_learned_fee_and_delay_outrank_same_day_exact_amount(spark, tmp_path):
    orders = [order(number, str(100 + number)) for number in range(40)]
    lines = [
        make_statement_line(n, f"CH_{n}", (100 + n) * Decimal("0.97"), days=2)
        for n in range(35)
    ]
    lines += [make_statement_line(n, f"CH_{n}", str(100 + n)) for n in range(35, 40)]
    orders += [
        order(51, "200"),
        order(52, "194", created_at=timestamp_at(days=2)),
        order(53, "777"),
    ]
    lines += [
        make_statement_line(50, None, "194", days=2),
        make_statement_line(60, "stray", "5"),
    ]
    data_dir = write_tables(tmp_path, payment_order=orders, channel_statement=lines)

    ranked_df = matching.learned_line_matching(spark, data_dir)
    assert collect_sorted_rows(ranked_df, "line_id", "place", "order_id") == [
        (50, 1, 51),
        (50, 2, 52),
        (60, None, None),
    ]


def test_similar_ref_breaks_tie_between_equally_likely_orders(
    spark, tmp_path, as_if_large
):
    orders = [order(number, str(number)) for number in range(1, 6)] + [
        order(number) for number in range(100, 200)
    ]
    lines = [
        make_statement_line(number, f"CH_{number}", str(number))
        for number in range(1, 6)
    ]
    orders.append(order(999, channel_ref="CH_ABCDEF"))
    lines.append(make_statement_line(50, "ch_abxdef"))
    data_dir = write_tables(tmp_path, payment_order=orders, channel_statement=lines)

    ranked_df = matching.learned_line_matching(spark, data_dir)
    assert collect_sorted_rows(ranked_df, "place", "order_id", "similar_ref") == [
        (1, 999, True),
        (2, 100, False),
        (3, 101, False),
    ]


def test_rare_fee_pattern_is_learned_and_unrelated_order_does_not_mask_similar_ref(
    spark, tmp_path
):
    orders = [order(number, str(100 + number)) for number in range(10_000)]
    lines = [
        make_statement_line(
            number, f"CH_{number}", str(100 + number - (7 if number < 3 else 0))
        )
        for number in range(10_000)
    ]
    orders += [order(number, "50") for number in range(20_000, 20_005)] + [
        order(30_000, "50", channel_ref="CH_ABCDEF")
    ]
    orders.append(
        order(
            30_001,
            "1",
            channel_ref="CH9ABCDEX",
            currency="USD",
            created_at=timestamp_at(days=9),
        )
    )
    lines.append(make_statement_line(30_000, "CH_ABCDEX", "43"))
    data_dir = write_tables(tmp_path, payment_order=orders, channel_statement=lines)

    ranked_df = matching.learned_line_matching(spark, data_dir, places=2)
    assert collect_sorted_rows(ranked_df, "place", "order_id", "similar_ref") == [
        (1, 30_000, True),
        (2, 20_000, False),
    ]


def test_shuffled_row_count_stays_bounded_with_many_fee_patterns(spark, tmp_path):
    fees = [Decimal(number // 3 + 1) / 1000 for number in range(600)]
    orders = [order(number, str(100 + number)) for number in range(600)]
    lines = [
        make_statement_line(number, f"CH_{number}", 100 + number - fee)
        for number, fee in enumerate(fees)
    ]
    orders += [
        order(number, str(number), channel_ref=None) for number in range(1000, 2000)
    ]
    orders += [order(number, "1500", channel_ref=None) for number in range(2000, 2010)]
    lines += [
        make_statement_line(1000, None, "1499.8"),
        make_statement_line(1001, None, "1000.999"),
        make_statement_line(1002, None, "1000.5"),
    ]
    data_dir = write_tables(tmp_path, payment_order=orders, channel_statement=lines)

    with counted_shuffles(spark, tmp_path / "log") as shuffle_metrics:
        ranked_rows = collect_sorted_rows(
            matching.learned_line_matching(spark, data_dir),
            "line_id",
            "place",
            "order_id",
        )

    assert ranked_rows == [
        (1000, 1, 1500),
        (1000, 2, 2000),
        (1000, 3, 2001),
        (1001, 1, 1001),
        (1002, None, None),
    ]
    assert 0 < shuffle_metrics["rows"] < 10 * (len(orders) + len(lines))


def test_learned_matching_recovers_pairs_with_masked_refs(
    spark, large_sample_dir, tmp_path
):
    unique_pairs_sql = """SELECT line_id, id FROM channel_statement JOIN payment_order USING (channel_ref)
        QUALIFY count(*) OVER (PARTITION BY channel_ref) = 1"""
    holdout = dict(
        random.Random(5).sample(
            collect_sorted_rows(run_sql(unique_pairs_sql, large_sample_dir)), 1000
        )
    )
    lines = pq.read_table(f"{large_sample_dir}/channel_statement.parquet").to_pylist()
    data_dir = write_tables(
        tmp_path,
        payment_order=pq.read_table(
            f"{large_sample_dir}/payment_order.parquet"
        ).to_pylist(),
        channel_statement=[
            {**row, "channel_ref": None} if row["line_id"] in holdout else row
            for row in lines
        ],
    )

    ranked_rows = collect_sorted_rows(
        matching.learned_line_matching(spark, data_dir), "line_id", "order_id", "place"
    )
    ranks = [
        rank
        for line_id, order_id, rank in ranked_rows
        if line_id in holdout and holdout[line_id] == order_id
    ]
    assert ranks.count(1) >= 0.75 * len(holdout)
    assert len(ranks) >= 0.9 * len(holdout)


def test_empty_input_returns_no_suggestions(spark, empty_dir):
    assert matching.netted_line_matching(spark, empty_dir).isEmpty()
    assert matching.learned_line_matching(spark, empty_dir).isEmpty()


def test_each_long_chain_of_cross_linked_refs_forms_one_case(
    spark, tmp_path, as_if_large
):
    numbers = random.Random(5).sample(range(1000, 2000), 1000)
    chains = [numbers[:700], numbers[700:998]]
    edges = [pair for chain in chains for pair in zip(chain, chain[1:])]
    events = [
        make_status_event(src, f"PO_{src}", "SUCCESS", 0, f"CH_{dst}")
        for src, dst in edges
    ]
    data_dir = write_tables(
        tmp_path,
        payment_order=[order(number) for number in numbers],
        status_event=events,
    )

    assert collect_sorted_rows(
        matching.linked_payment_cases(spark, data_dir)
    ) == sorted(
        (f"PO_{number}", f"PO_{min(chain)}", len(chain), len(chain))
        for chain in chains
        for number in chain
    )
