"""Reading exported text files by their own headers."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from lapsewise.sources.export import load_sales_export, read_sales_export
from lapsewise.sources.tables import MissingColumnError

NAMES = ["line_id", "date_order", "date_invoice", "product_id", "client_id", "sales_net", "quantity", "order_channel", "branch_id"]
LINE = dict(zip(NAMES, ["1", "2019-01-02", "2019-01-05", "7", "42", "-3.5000", "2", " by phone ", "9"]))


def write(folder, name, order, *lines):
    text = [";".join(order), *(";".join(line.get(c, "x") for c in order) for line in lines)]
    (folder / name).write_text("\n".join(text) + "\n")


def test_columns_bind_by_name_in_any_order(spark, tmp_path):
    empty = dict.fromkeys(NAMES, "") | {"line_id": "2"}
    write(tmp_path, "a.csv", NAMES, LINE, LINE)
    write(tmp_path, "b.csv", [*reversed(NAMES), "remark"], LINE, empty)
    rows = sorted(load_sales_export(spark, str(tmp_path), str(tmp_path / "table")).collect(), key=lambda r: r.line_id)
    want = (1, dt.date(2019, 1, 2), dt.date(2019, 1, 5), 7, 42, Decimal("-3.5"), 2, " by phone ", 9)
    assert [tuple(r) for r in rows] == [want] * 3 + [(2, *[None] * 8)]


def test_missing_columns_and_malformed_values_fail(spark, tmp_path):
    for folder in ("short", "wrong"):
        (tmp_path / folder).mkdir()
    write(tmp_path / "short", "a.csv", NAMES[:-1], LINE)
    with pytest.raises(MissingColumnError):
        read_sales_export(spark, str(tmp_path / "short"))
    write(tmp_path / "wrong", "a.csv", NAMES, LINE | {"quantity": "two"})
    with pytest.raises(Exception, match="CAST_INVALID_INPUT"):
        read_sales_export(spark, str(tmp_path / "wrong")).collect()
