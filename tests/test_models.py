import random
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from ledgerlift.models import card_categories
from ledgerlift.models.average_cost import average_costs
from ledgerlift.models.card_categories import card_category_model
from ledgerlift.models.load_time import load_time_model
from ledgerlift.operators import components
from tests.comparison import assert_same_rows, rows_of
from tests.sources import database, write_source


@pytest.mark.parametrize("edges_per_task", [3, 10_000])
def test_connected_components_handles_long_chains_and_star_graphs(
    table, configure, monkeypatch, edges_per_task
):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_task)})
    monkeypatch.setattr(components, "BATCHES_IN_MEMORY", 1)
    id_offset = 2**62
    chain_edges = [("a", node, node + 1) for node in range(150)]
    star_edges = [("a", -1, id_offset + node) for node in range(50)]
    other_graph_edges = [("b", 0, 150), ("b", 150, 0), ("b", 7, 7)]
    labels_df = components.connected_components(
        table(
            "graph string, a long, b long",
            *chain_edges,
            *star_edges,
            *other_graph_edges,
        )
    )

    nodes_by_component = defaultdict(list)
    for graph, node, label in rows_of(labels_df.select("graph", "node", "label")):
        nodes_by_component[graph, label].append(node)
    assert sorted(
        (graph, sorted(nodes)) for (graph, _), nodes in nodes_by_component.items()
    ) == [
        ("a", [-1, *range(id_offset, id_offset + 50)]),
        ("a", list(range(151))),
        ("b", [0, 150]),
    ]


@pytest.mark.parametrize("stretch_movements", [1, 7, 1000])
def test_average_cost_matches_sequential_calculation(table, stretch_movements):
    rng = random.Random(3)
    movements = [
        (
            datetime(2025, 1, rng.randint(1, 28)),
            rng.random() < 0.5,
            movement_id,
            *amounts,
        )
        for movement_id in range(200)
        for amounts in [(Decimal(rng.randint(1, 40)) / 4, Decimal(rng.randint(0, 90)))]
    ]
    stock = avg_cost = issued_cost = Decimal(0)
    for _, is_issue, _, quantity, price in sorted(movements):
        if is_issue:
            stock = stock - quantity
            issued_cost = issued_cost + quantity * avg_cost
        elif stock > 0:
            avg_cost = (stock * avg_cost + quantity * price) / (stock + quantity)
            stock += quantity
        else:
            stock, avg_cost = stock + quantity, price

    movements_df = table(
        "db_id long, kod string, datum timestamp_ntz, is_issue boolean, id long, "
        "quantity decimal(28,4), kcjedn decimal(19,4)",
        *((1, "item", *movement) for movement in movements),
    )
    expected = (1, "item", 200, stock, float(avg_cost), float(issued_cost))
    assert_same_rows(average_costs(movements_df, stretch_movements), [expected])


def test_load_time_model_has_zero_error_on_linear_data(spark, tmp_path):
    log_lines = []
    for table_name, row_count in [
        ("FA", 1000),
        ("FA", 3000),
        ("FA", 47_000),
        ("PH", 1000),
        ("PH", 1000),
    ]:
        log_lines.append(f"2025-06-01 02:00:00 Synchronizace tabulky: {table_name}")
        log_lines.append(
            f"2025-06-01 02:00:{3 + row_count // 1000:02d} [a] ✓ db / {table_name}: {row_count} řádků"
        )
    (tmp_path / "sync.log").write_text("\n".join(log_lines), encoding="utf-8")
    assert_same_rows(
        load_time_model(spark, None, log_dir=tmp_path),
        [("FA", 3, 3.0, 0.001, 0.0, 103.0)],
    )


def test_category_model_meets_accuracy_threshold_and_is_deterministic(
    spark, sample_dir, configure
):
    cards = card_category_model(spark, sample_dir).collect()
    is_correct = [
        card.suggested == card.category
        for card in cards
        if card.suggested and card.category
    ]
    assert sum(is_correct) >= 0.75 * len(is_correct) > 0
    assert all((card.nazev is None) == (card.suggested is None) for card in cards)
    assert all(0 < card.confidence <= 1 for card in cards if card.nazev is not None)

    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "3"}
    )
    assert set(card_category_model(spark, sample_dir).collect()) == set(cards)


def train_and_suggest_categories(spark, output_dir, training_examples, card_names):
    """Train on (name, category ID) pairs and return (suggestion, confidence) by card name."""
    cards = [(2, *card) for card in training_examples] + [
        (1, name, 3) for name in card_names
    ]
    labels = {1: "tea", 2: "soap", 3: "only on current cards"}
    source_dir = write_source(
        output_dir,
        source_databases=[database(1, "a"), database(2, "a", 1)],
        stock_cards=[
            dict(db_id=db_id, id=card_id, nazev=name, refvprzaskategor=category_id)
            for card_id, (db_id, name, category_id) in enumerate(cards)
        ],
        code_lists=[
            dict(db_id=db_id, list_name="sVPULpol", id=category_id, stext=label)
            for db_id in (1, 2)
            for category_id, label in labels.items()
        ],
    )
    return {
        c.nazev: (c.suggested, c.confidence)
        for c in card_category_model(spark, source_dir).collect()
    }


def test_category_model_normalizes_names_and_falls_back_to_majority_class(
    spark, tmp_path
):
    training_examples = [
        ("černý čaj", 1),
        ("zelený čaj", 1),
        ("bílý čaj", 1),
        ("mýdlo", 2),
    ]
    suggestions = train_and_suggest_categories(
        spark,
        tmp_path,
        training_examples,
        ["Nové mýdlo", " NOVÉ MÝDLO ", "???", "", None],
    )
    assert (
        suggestions["Nové mýdlo"]
        == suggestions[" NOVÉ MÝDLO "]
        == ("soap", pytest.approx(11 / 20))
    )
    assert suggestions["???"] == suggestions[""] == ("tea", 0.75)
    assert suggestions[None] == (None, None)


def test_salting_skewed_token_does_not_change_suggestions(spark, tmp_path, monkeypatch):
    training_examples = [("bio čaj", 1), ("bio mýdlo", 2)]
    card_names = [f"bio čaj {n}" for n in range(30)]
    monkeypatch.setattr(card_categories, "PAIRS_PER_SHARE", 4)
    suggestions = train_and_suggest_categories(
        spark, tmp_path, training_examples, card_names
    )
    assert suggestions == dict.fromkeys(card_names, ("tea", pytest.approx(2 / 3)))


def test_category_model_suggests_nothing_without_training_data(spark, tmp_path):
    assert train_and_suggest_categories(spark, tmp_path, [], ["čaj"]) == {
        "čaj": (None, None)
    }
