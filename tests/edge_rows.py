"""Small hand-made sales rows that cover the gate's edge cases, as raw CSV text."""

from __future__ import annotations

import os

# Columns of the edge CSV: the fields the gate and the reports read.
EDGE_HEADER = "holding,id_transacao,id_vendedor,item_vendido,quantidade,valor_unitario,custo_unitario,valor_total_transacao,data"

# One line per case; the comment says what the gate must do with it.
EDGE_LINES = [
    "A,E01,S1,pen,2,10,4,20,2025-01-05",  # clean
    "A,,S1,pen,1,10,4,10,2025-01-05",  # empty id: required
    "A,NA,S1,pen,1,10,4,10,2025-01-05",  # null token id: required
    "A,E04,S1,pen,abc,10,4,10,2025-01-05",  # bad number: required only
    "A,E05,S1,pen,1,10,NaN,10,2025-01-05",  # NaN cost: required
    "A,E06,S1,pen,0,10,4,0,2025-01-05",  # zero quantity: positive
    "A,E07,S1,pen,-2,-10,4,20,2025-01-05",  # two negatives reconcile: positive
    "A,E08,S1,ink,1,100,40,100.05,2025-01-05",  # gap just under 0.05 as a double: clean
    "A,E09,S1,ink,1,200,40,200.05,2025-01-05",  # gap just over 0.05 as a double: reconcile
    "A,E10,S1,ink,1,-5,,99,2025-01-05",  # all three rules
    "A,E11,S2,pen,2.5,10,4,25,2025-02-01",  # fractional quantity: clean
    "A,E12,S2,pen,1,10,-3,10,2025-02-01",  # negative cost: clean
    "A,E13,S2,pen,1,10,4,10,2025-02-30",  # impossible date: clean, undated
    "A,E14,,pen,3,10,4,30,2025-02-01",  # no seller: clean
    ",E15,S1,pen,4,10,4,40,2025-02-01",  # no unit: clean
    "A,E01,S1,pen,2,10,4,20,2025-01-05",  # exact duplicate of E01: clean, counted twice
    "B,E17,S1,pen,1,10,15,10,2025-01-05",  # negative margin: clean
    "B,E18,S1,pin,1,0.02,0,-0.01,2025-01-05",  # negative total within tolerance: clean
]

EXPECTED_FAILURES = {
    "E01": [],
    None: ["required"],
    "E04": ["required"],
    "E05": ["required"],
    "E06": ["positive"],
    "E07": ["positive"],
    "E08": [],
    "E09": ["reconcile"],
    "E10": ["required", "positive", "reconcile"],
    "E11": [],
    "E12": [],
    "E13": [],
    "E14": [],
    "E15": [],
    "E17": [],
    "E18": [],
}


def write_edge_csv(folder: str, name: str = "edge.csv") -> str:
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(EDGE_HEADER + "\n")
        for line in EDGE_LINES:
            fh.write(line + "\n")
    return folder
