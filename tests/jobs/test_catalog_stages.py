from collections import defaultdict
from pathlib import Path

import pytest

from tallynet.cli import main
from tallynet.plans.catalog_stages import CatalogStages, run_catalog_stages
from tallynet.plans.features_sql import CODED_CLICKS_WITHOUT_NOISE
from tallynet.plans.inputs_sql import CURRENT_CLICKS_CTE
from tallynet.sources.model_files import read_models, save_named_models
from tallynet.sources.tables import CatalogTableSource, TableNotFoundError
from tests import brute_force
from tests.support import assert_rows_equal, get_file_mtimes, frame


def test_trains_one_network_per_partner_from_tables_or_paths(
    spark, data_dir, duck, out
):
    partner_by_click = dict(
        duck.sql(
            f"WITH {CURRENT_CLICKS_CTE} SELECT click_id, partner FROM clicks"
        ).fetchall()
    )
    encoded_clicks = duck.sql(CODED_CLICKS_WITHOUT_NOISE).fetchall()
    groups = defaultdict(list)
    for click_id, *codes in encoded_clicks:
        groups[partner_by_click[click_id]].append(tuple(codes))
    expected = [
        (name, *row)
        for name, rows in groups.items()
        for row in brute_force.compute_pipeline_odds(rows, noise=0)
    ]
    assert_rows_equal(
        run_catalog_stages(spark, data_dir, out, database="staged"), expected
    )
    assert len(list(Path(out, "models").glob("model=*/*.json"))) == len(groups)

    mtimes_before = get_file_mtimes(out)
    with pytest.raises(TableNotFoundError, match="staged.rooms"):
        CatalogStages(
            spark, out, "staged.partner_clicks", "staged.rooms", "staged.click_features"
        ).run("all")
    with pytest.raises(TableNotFoundError, match="click_features"):
        CatalogStages(spark, out).run("network-query")
    assert get_file_mtimes(out) == mtimes_before

    main(["catalog", "oracle", "--out", out, "--set", "features=staged.click_features"])
    path_stages = CatalogStages(
        spark,
        out,
        f"{data_dir}/partner_clicks.parquet",
        "staged.hotels",
        f"{out}/coded",
    )
    path_stages.run("features-extraction")
    assert_rows_equal(
        spark.read.parquet(f"{out}/coded"),
        spark.table("staged.click_features").collect(),
    )
    path_stages.run("network-query")
    path_stages.run("validation")
    assert_rows_equal(path_stages.report(), expected)
    CatalogTableSource(spark, "staged").drop_database()
    assert Path(data_dir, "hotels.parquet").exists()


def test_arbitrary_model_names_round_trip(spark, out):
    rows = [
        (name, 0, 2, "v", [], [])
        for name in (None, "", " ", "a", "A", "01", "a/b=c%", "é" * 500)
    ]
    schema = "partner STRING, node_idx INT, cardinality INT, node_name STRING, parents ARRAY<INT>, scores ARRAY<DOUBLE>"
    save_named_models(frame(spark, rows, schema), out, "partner")
    assert_rows_equal(read_models(spark, out, ["partner STRING"]).drop("model"), rows)
