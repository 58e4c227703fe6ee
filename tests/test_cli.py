"""The command line lists every report job it can run."""

from __future__ import annotations

import contextlib
import io

from farelane.__main__ import REPORTS, main


def test_list_names_every_report():
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        main(["list"])
    names = out.getvalue().split()
    assert names == sorted(REPORTS)
    assert {"top_revenue_zones", "csv_file_profile", "landing_load_reconciliation"} <= set(names)
