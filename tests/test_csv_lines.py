"""CSV trees are split over tasks unless a quoted field spans lines."""

from __future__ import annotations

import pytest

from starweave.sources.files import scan_csv_dir, spans_lines


@pytest.mark.parametrize("body,breaks,rows", [
    ('1,"x, ""y"""\n2,\n,"',True, None),
    ('1,"x, ""y"""\n2,\n"",z\n', False, [("1", 'x, "y"'), ("2", None), (None, "z")]),
    ('1,"first\nsecond"\n2,b\n', True, [("1", "first\nsecond"), ("2", "b")]),
    ('5","first\nsecond"\n', True, None),  # two quotes on the line, one of them open
    ('1,"' + '""' * 3000 + '"\n', False, [("1", '"' * 3000)]),
])
def test_fields_that_span_lines(spark, tmp_path, body, breaks, rows):
    (tmp_path / "day").mkdir()
    (tmp_path / "day" / "a.csv").write_text("a,b\n" + body)
    assert spans_lines(spark, str(tmp_path)) == breaks
    if rows:
        assert [tuple(r) for r in scan_csv_dir(spark, str(tmp_path)).collect()] == rows
