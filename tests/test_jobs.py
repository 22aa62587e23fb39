"""The export program end to end: CSV in, CSV out, schema printed, total printed."""

from __future__ import annotations

from pathlib import Path

import pytest

from faretrail import catalog
from faretrail.jobs import export
from faretrail.sources import write_csv
from tests.helpers import rows_of, same_rows
from tests.tables import ZONES, write_tables


def _zones_csv(path: Path) -> str:
    lines = ['"LocationID","Borough","Zone","service_zone"']
    lines += [f'"{i}","{b}","{z}","{s}"' for i, b, z, s in ZONES]
    path.write_bytes(("\r\n".join(lines) + "\r\n").encode())
    return str(path)


def test_export_job(spark, tmp_path):
    folder = write_tables(spark, str(tmp_path / "tables"))
    printed = []
    dest = str(tmp_path / "export")
    written = export.run(spark, f"{folder}/historical_trips.parquet", dest, _zones_csv(tmp_path / "zones.csv"), printed.append)
    assert "pickup_datetime" in printed[0]
    (total,) = catalog.export_total(spark, folder).first()
    assert float(printed[-1].removeprefix("grand_total: ")) == pytest.approx(total)
    want = rows_of(catalog.export_impact(spark, folder))
    assert written.columns[:2] == ["pickup_taxizone_id", "total_trips"]
    reordered = [(r[0], r[3], r[1], r[2], r[4], r[5], r[6], r[7], r[8], r[9]) for r in rows_of(written)]
    assert same_rows(reordered, want)
    header = next(p for p in Path(dest).glob("part-*.csv") if p.stat().st_size).read_text().splitlines()[0]
    assert header.startswith("pickup_taxizone_id,total_trips,total_amount,time_bucket,Borough,Zone,groupedRides")
    with pytest.raises(Exception):
        export.run(spark, f"{folder}/historical_trips.parquet", dest, str(tmp_path / "zones.csv"), printed.append)


def test_export_reads_back_in_order_from_many_files(spark, tmp_path):
    rows = [(i, 1, 1.0, "2010-01-01 00:00:00", "East", "Zone", 0.0, 0.0, 0.0, float(i * 37 % 50)) for i in range(50)]
    dest = str(tmp_path / "export")
    write_csv(spark.createDataFrame(rows, export.EXPORT_SCHEMA).repartition(7), dest)
    assert [r.totalImpact for r in export.read_export(spark, dest).collect()] == [float(i) for i in range(49, -1, -1)]
