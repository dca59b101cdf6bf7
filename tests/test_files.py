from nosewise.plans.files import rebuild_from_files
from nosewise.sources import files
from nosewise.sources.stores import read_stored


def test_snapshots_keep_every_text_in_any_column_order(spark, tmp_path):
    (tmp_path / "s").mkdir()
    (tmp_path / "s" / "a.csv").write_bytes('\ufeffscrape_date,name,brand\n"2026-04-01","a, ""b""\nc\r\nd"," É "\n2026-04-02,nan,""\n'.encode())
    (tmp_path / "s" / "b.csv").write_text('"brand","scrape_date"\n"N/A",2026-04-03\n')
    got = sorted(map(tuple, files.read_snapshots(spark, f"{tmp_path}/s").select("scrape_date", "name", "brand").collect()))
    assert got == [("2026-04-01", 'a, "b"\nc\r\nd', " É "), ("2026-04-02", "nan", None), ("2026-04-03", None, "N/A")]


def test_bad_rate_files_are_an_empty_cache(spark, tmp_path):
    (tmp_path / "bad.json").write_text('{"2026-04-01": {"USD": 0.9')
    (tmp_path / "good.json").write_text('{"2026-04-01": {"USD": 0.9, "EUR": 1}, "soon": {"USD": 1}}')
    assert files.read_rates(spark, f"{tmp_path}/none.json").count() == files.read_rates(spark, f"{tmp_path}/bad.json").count() == 0
    assert [r.rates for r in files.read_rates(spark, f"{tmp_path}/good.json").collect()] == [{"USD": 0.9, "EUR": 1.0}]


def test_rebuilt_tables(spark, tmp_path):
    (tmp_path / "offers.csv").write_text("scrape_date,country,name,brand,price_raw,stars_raw\n2026-04-01,USA,A,B,$10.00,\n2026-04-01,USA,C,B,,\n")
    (tmp_path / "profiles.csv").write_text("scrape_date,name,brand,rating_raw\n2026-04-01,A,B,4.5\n")
    (tmp_path / "catalog.json").write_text('[{"entry_no": 1, "name": "A", "brand": "B"}, {"entry_no": 2, "name": "C", "brand": "B", "size_alternatives": [50]}]')
    got = rebuild_from_files(spark, *(f"{tmp_path}/{n}" for n in ("profiles.csv", "offers.csv", "catalog.json", "none.json")), store_dir=f"{tmp_path}/out")
    assert [(r.name, r.price, r.price_eur, r.rating) for r in got.collect()] == [("A", 10.0, 8.53, 4.5)]
    catalog = read_stored(spark, f"{tmp_path}/out/perfume_catalog").orderBy("entry_no").collect()
    assert [(r.name, r.category, r.size_alternatives) for r in catalog] == [("A", None, None), ("C", None, [50.0])]
