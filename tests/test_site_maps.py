import json
from pathlib import Path

from pyspark.sql import Window
from pyspark.sql.functions import expr, row_number

from skysweep.plans.coverage import best_server_map, site_map_export
from skysweep.plans.flights import track_simplification
from skysweep.plans.transmitters import transmitter_locations
from skysweep.sinks import text_files
from skysweep.sources.tables import read_table
from tests.support.compare import assert_same_rows
from tests.support.datasets import write_tables
from tests.support.rows import capture, heartbeat, position, sample


def read_geojson_positions(out_dir: str):
    for file in Path(out_dir, "maps").iterdir():
        collection = json.loads(file.read_text())
        assert collection["type"] == "FeatureCollection"
        for feature in collection["features"]:
            layer, name, dbm = feature["properties"].values()
            geometry_type, coords = feature["geometry"].values()
            coords = {"Point": [coords], "LineString": coords, "Polygon": coords[0]}[
                geometry_type
            ]
            for vertex_no, vertex in enumerate(coords, start=1):
                yield int(
                    file.stem
                ), layer, name, vertex_no, geometry_type, *vertex, dbm


def test_exports_each_feature_type(spark, tmp_path, out_dir):
    # Synthetic MAC address containing GeoJSON syntax, to exercise escaping.
    mac = 'é"},"geometry":{"type":"X"\n[1,2]'
    data_dir = write_tables(
        tmp_path / "data",
        packets=[sample(mac, -40, 30, -15) for _ in range(5)],
        telemetry=[heartbeat(), position(0), position(1, lon=1), position(70_000)],
        captures=[capture(site_id=7)],
    )
    west = -15.000125
    east = -14.999875
    south = 29.999875
    north = 30.000125
    ring = [(west, south), (east, south), (east, north), (west, north), (west, south)]
    expected = [
        (7, "track", "run/1", 1, "LineString", 20.0, 10.0, None),
        (7, "track", "run/1", 2, "LineString", 1e-7, 10.0, None),
        (7, "track", "run/2", 1, "Point", 20.0, 10.0, None),
        (7, "transmitter", mac, 1, "Point", -15.0, 30.0, -40),
        *(
            (7, "coverage", "120000/-60000", n, "Polygon", *p, None)
            for n, p in enumerate(ring, 1)
        ),
    ]
    assert_same_rows(site_map_export.run(spark, data_dir, out_dir), expected)
    assert_same_rows(read_geojson_positions(out_dir), expected)


def test_multipart_maps_match_upstream_job_outputs(
    spark, awkward_dir, out_dir, monkeypatch
):
    monkeypatch.setattr(text_files, "PART_BYTES", 20_000)
    monkeypatch.setattr(site_map_export, "_BLOCK_LINES", 77)
    Path(out_dir, "maps").mkdir(parents=True)
    Path(out_dir, "maps/stale.geojson").touch()
    exported_df = site_map_export.run(spark, awkward_dir, out_dir)
    assert_same_rows(exported_df, read_geojson_positions(out_dir))

    tracks_df = track_simplification.run(spark, awkward_dir)
    tracks_df = tracks_df.join(
        read_table(spark, awkward_dir, "captures"), "capture_id"
    ).select(
        "site_id",
        expr("capture_id || '/' || flight_no"),
        row_number().over(Window.partitionBy("capture_id", "flight_no").orderBy("seq")),
        "lon",
        "lat",
    )
    track_layer_df = exported_df.where("layer = 'track'").select(
        "site_id", "name", "vertex_no", "lon", "lat"
    )
    assert_same_rows(track_layer_df, tracks_df.dropna().collect())
    layer_counts = dict(exported_df.groupBy("layer").count().collect())
    assert (
        layer_counts["transmitter"]
        == transmitter_locations.run(spark, awkward_dir).count()
    )
    assert (
        layer_counts["coverage"] == 5 * best_server_map.run(spark, awkward_dir).count()
    )
