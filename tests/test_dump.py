"""Loading the CRM's CSV dump."""

from pathlib import Path

import pytest

from subtide.plans.ingest import REJECTS_TABLE, load_dump
from subtide.sources.crm import read_table, table_path
from subtide.sources.schemas import CRM_TABLES
from tests.support import collect_sorted_rows

# Synthetic strings that break naive CSV writers or parsers.
EDGE_CASE_TEXTS = (
    *(None, "", " ", "  padded  ", "\t", "NA", "null", "\\N", "#comment"),
    *("a,b", '"', '""', '"quoted"', 'ends in "', '",\n"', "\\", '\\"', "ends in \\"),
    *(
        "\n",
        "\r",
        "\r\n",
        "one\ntwo\r\nthree\rfour\n\n",
        "\u2028\u0085\x0b\x0c",
        "\ufeffmark",
        "nul\x00inside",
    ),
    *("日本語 \U0001f680", "long " * 20_000),
)


def write_csv(dump_path: Path, line_end: str = "\n", **records: list[str]) -> str:
    for table, columns in CRM_TABLES.items():
        (dump_path / table).mkdir(parents=True)
        lines = [",".join(columns), *records.get(table, [])]
        (dump_path / table / "export.csv").write_bytes(
            "".join(line + line_end for line in lines).encode()
        )
    return str(dump_path)


def test_profile_distinguishes_null_from_empty_string(spark, tmp_path):
    dump_path = write_csv(
        tmp_path / "dump", accounts=["A1,Zoë,,,,,,3,,", 'A2,"",,,,,,3,,', "A3,,,,,,,,,"]
    )
    profile = {
        row[:2]: row[2:]
        for row in collect_sorted_rows(
            load_dump(spark, dump_path, str(tmp_path / "raw"))
        )
    }
    assert len(profile) == 52
    assert profile["accounts", "account_name"] == (3, 1, 2, 3)
    assert profile["accounts", "seats"] == (3, 1, 1, None)
    assert profile["feature_usage", "usage_id"] == (0, 0, 0, 0)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_malformed_records_are_quarantined_with_file_name(spark, tmp_path, line_end):
    # Deliberately malformed synthetic records.
    malformed_records = [
        "U2,S1,2024-01-01,search,many,5,0,true",
        "U3,S1",
        "U4,S1,2024-02-30,search,1,5,0,true",
    ]
    dump_path = write_csv(
        tmp_path / "dump",
        line_end,
        feature_usage=["U1,S1,2024-01-01,search,1,5,0,true", *malformed_records],
    )
    raw_path = str(tmp_path / "raw")
    load_dump(spark, dump_path, raw_path, line_end)
    assert collect_sorted_rows(
        read_table(spark, raw_path, "feature_usage"), "usage_id", "is_beta_feature"
    ) == [("U1", True)]
    rejected_rows = spark.read.parquet(table_path(raw_path, REJECTS_TABLE)).collect()
    assert sorted(row.unparsed_record for row in rejected_rows) == malformed_records
    assert all(
        row.file_name.endswith("feature_usage/export.csv") for row in rejected_rows
    )
