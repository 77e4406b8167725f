"""The medal model on held-out Games, and the normalized warehouse tables."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from oracle import data_root
from podium.plans import model, warehouse
from podium.sources.tables import clean_entries, clean_lookup


def test_medal_model_beats_chance_on_held_out_games(spark):
    entries = clean_entries(spark, os.path.join(data_root(), "sf0.01"))
    result = model.train_medal_model(entries)
    held_out = entries.where(F.col("Year") >= model.HOLDOUT_FROM_YEAR).count()
    assert result.holdout_predictions.count() == held_out
    assert 0.0 < result.base_rate < 1.0
    # The ranking of held-out entries beats chance (AUC 0.5): with several
    # hundred held-out medals the AUC's standard error is about 0.012.
    assert result.holdout_auc > 0.52
    probs = result.holdout_predictions.agg(F.min("medal_probability"), F.max("medal_probability")).first()
    assert 0.0 <= probs[0] <= probs[1] <= 1.0


def test_warehouse_tables_have_keys_and_keep_every_entry(spark):
    tables = os.path.join(data_root(), "odd")
    if not os.path.isdir(tables):
        tables = os.path.join(data_root(), "sf0.01")
    entries, lookup = clean_entries(spark, tables), clean_lookup(spark, tables)
    folder = tempfile.mkdtemp(prefix="run-")
    counts = {r.table_name: r.row_count for r in warehouse.save_warehouse(spark, entries, lookup, folder).collect()}
    assert counts["entries"] == entries.count()
    for name, key in [("athletes", "ID"), ("games", "Games"), ("events", "Event"), ("committees", "NOC")]:
        saved = spark.table(warehouse.table_name(name))
        assert saved.count() == counts[name] == saved.select(key).distinct().count()
    facts = spark.table(warehouse.table_name("entries"))
    games = spark.table(warehouse.table_name("games"))
    assert facts.where(F.col("Games").isNotNull()).join(games, "Games", "left_anti").count() == 0
    assert counts["games"] == entries.where(F.col("Games").isNotNull()).select("Games").distinct().count()
