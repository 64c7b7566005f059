"""Which measurement lines with an unknown measurement number belong to."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sitecost.operators.measurements import HEADER_KEY
from sitecost.sources.schemas import CK


def closest_pairs(strays: list[tuple[int, int]], headers: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Pair (time, number) of strays and headers one to one, the closest in time first.

    Ties go to the lower stray number, then the lower header number. Points in
    time are kept in order. The closest pair left is always of two neighbouring
    points, so the work grows little faster than the number of rows.
    """
    at: dict[int, tuple[list[int], list[int]]] = {}
    for side, rows in enumerate((strays, headers)):
        for time, number in sorted(rows, key=lambda row: row[1], reverse=True):
            at.setdefault(time, ([], []))[side].append(number)
    pairs = []
    for both in at.values():
        while both[0] and both[1]:
            pairs.append((both[0].pop(), both[1].pop()))
    # Each point now has strays or headers only, the lowest number last.
    points = [(time, int(not both[0]), both[0] or both[1]) for time, both in sorted(at.items()) if both[0] or both[1]]
    before, after = list(range(-1, len(points) - 1)), list(range(1, len(points) + 1))

    def candidate(i: int, j: int) -> tuple[int, int, int, int, int] | None:
        if i < 0 or j >= len(points) or points[i][1] == points[j][1]:
            return None
        stray, header = (i, j) if points[j][1] else (j, i)
        return points[j][0] - points[i][0], points[stray][2][-1], points[header][2][-1], i, j

    waiting = [found for i in range(len(points) - 1) if (found := candidate(i, i + 1))]
    heapify(waiting)
    while waiting:
        _, stray, header, i, j = best = heappop(waiting)
        if not points[i][2] or not points[j][2]:
            continue
        if (now := candidate(i, j)) != best:
            # One of the two numbers has gone to another point.
            heappush(waiting, now)
            continue
        pairs.append((stray, header))
        points[i][2].pop()
        points[j][2].pop()
        left, right = i, j
        if not points[i][2]:
            left = before[i]
        if not points[j][2]:
            right = after[j]
        if left >= 0:
            after[left] = right
        if right < len(points):
            before[right] = left
        if found := candidate(left, right):
            heappush(waiting, found)
    return pairs


def match_stray_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Every measurement number without a header, with the header its lines probably belong to.

    Candidates are headers of the same contract that have no lines. They are
    paired one to one by the time between the first line's recording and the
    measurement, so no number and header are closer to each other than to what
    they got. Numbers for which no header is left get nulls. Only contracts
    with both kinds are paired, with one row per measurement number in a task,
    however many lines there are.
    """
    numbers = lines.groupBy(*HEADER_KEY).agg(F.count("*").alias("n_lines"), F.min("recorded_at").alias("time"))
    strays = numbers.join(headers, HEADER_KEY, "left_anti")
    empty = headers.join(lines.select(*HEADER_KEY), HEADER_KEY, "left_anti")
    empty = empty.groupBy(*HEADER_KEY).agg(F.min_by("status", "measured_at").alias("header_status"), F.min("measured_at").alias("time"))

    def side(rows: DataFrame, others: DataFrame, header: bool) -> DataFrame:
        micros = F.unix_micros(F.col("time").cast("timestamp"))
        return rows.where("time is not null").join(others, CK, "left_semi").select(
            *CK, "measurement_no", micros.alias("time"), F.lit(header).alias("header")
        )

    def pair(rows: pd.DataFrame) -> pd.DataFrame:
        split = [list(part[["time", "measurement_no"]].itertuples(index=False, name=None)) for part in (rows[~rows["header"]], rows[rows["header"]])]
        found = pd.DataFrame(closest_pairs(*split), columns=["measurement_no", "header_measurement_no"])
        return found.assign(**{key: rows[key].iloc[0] for key in CK})[[*CK, "measurement_no", "header_measurement_no"]]

    both = side(strays, empty, False).union(side(empty, strays, True))
    pairs = both.groupBy(*CK).applyInPandas(pair, "company_id int, contract_id bigint, measurement_no int, header_measurement_no int")
    statuses = empty.select(*CK, F.col("measurement_no").alias("header_measurement_no"), "header_status")
    return strays.drop("time").join(pairs.join(statuses, [*CK, "header_measurement_no"]), HEADER_KEY, "left")
