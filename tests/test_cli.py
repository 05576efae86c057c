from actlake.__main__ import main
from actlake.session import unique_table_name
from tests.test_loader import EDGE_CSV, write_csv


def test_load_rerun_status_and_compact_from_the_command_line(spark, scratch, capsys):
    write_csv(f"{scratch}/csv", "2019-10.csv", EDGE_CSV)
    table = unique_table_name()
    base = ["--store", f"{scratch}/store", "--table", table]
    assert main(base + ["load", "2019-10", "--csv-root", f"{scratch}/csv", "--chunk-size", "3"]) == 0
    assert main(base + ["load", "2019-10", "--csv-root", f"{scratch}/csv", "--chunk-size", "3"]) == 0
    out = capsys.readouterr().out
    assert "2019-10: loaded, 9 rows, 3 chunks" in out and "already_complete" in out
    assert main(base + ["status"]) == 0
    assert main(base + ["compact"]) == 0
    assert spark.table(table).count() == 9
