"""Dimensions delivered as CSV files. All names in the files are made up for the test."""

import pytest

from dealloom.sources.tables import load_dimensions, read_dimension

CARDS = ('\ufeffCard Type,Issuer,Bank,A,B,Card Name,Handler\n'
         'visa,DBS,DBS,"a, ""b""",,"Two\nlines\r\nhere",dbs_visa\n'
         'visa,DBS,DBS,"",, Café  ,dbs_visa\nvisa,DBS,DBS,"",, Café  ,dbs_visa\n'
         'amex,UOB,UOB,x,y,"last, no line end",uob_amex')


def deliver(tmp_path, **files):
    for name, text in files.items():
        (tmp_path / f"{name}.csv").write_bytes(text.encode())
    return {name: str(tmp_path / f"{name}.csv") for name in files}


def test_quotes_line_breaks_marks_and_copies(spark, tmp_path):
    told = load_dimensions(spark, deliver(tmp_path, cards=CARDS), str(tmp_path / "stored")).collect()
    assert {(r.dimension, tuple(r.cells), r.copies) for r in told} == {
        ("cards", ("visa", "DBS", "DBS", 'a, "b"', None, "Two\nlines\r\nhere", "dbs_visa"), 1),
        ("cards", ("visa", "DBS", "DBS", None, None, " Café  ", "dbs_visa"), 2),
        ("cards", ("amex", "UOB", "UOB", "x", "y", "last, no line end", "uob_amex"), 1)}
    assert read_dimension(spark, str(tmp_path / "stored"), "cards").count() == 4


def test_files_with_carriage_returns(spark, tmp_path):
    regions = '\ufeffa,b,c,d,e\r\n1,1,"Raffles, Place",x,"y\nz"\r\n2,1,Raffles,x,y\r\n'
    told = load_dimensions(spark, deliver(tmp_path, regions=regions), str(tmp_path / "stored")).collect()
    assert sorted(r.cells for r in told) == [["1", "1", "Raffles, Place", "x", "y\nz"], ["2", "1", "Raffles", "x", "y"]]


def test_a_repeated_sector_stops_the_run(spark, tmp_path):
    regions = "a,b,c,d,e\n1,1,Raffles,x,y\n2,1,Raffles,x,y\n"
    stored = load_dimensions(spark, deliver(tmp_path, regions=regions), str(tmp_path / "good"))
    assert stored.count() == 2 and read_dimension(spark, str(tmp_path / "good"), "regions").dtypes[0] == ("postal_sector", "int")
    with pytest.raises(ValueError, match="postal_sector 1 is repeated"):
        load_dimensions(spark, deliver(tmp_path, regions=regions + "1,2,Other,x,y\n", cards=CARDS), str(tmp_path / "bad"))
    assert not (tmp_path / "bad").exists()
