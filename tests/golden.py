"""A small hand-checked hospital: one month, four surgical cases.

All rows are made up for the tests. An empty field is null; timestamps are
wall-clock times.
"""

from __future__ import annotations

import csv
import io
from datetime import datetime
from decimal import Decimal

from pyspark.sql.types import DecimalType, LongType, TimestampNTZType

from casecost.schemas import SCHEMAS
from casecost.sources.tables import frames

TABLES_CSV = {
    "surgeries": """
10,1,1,100,S,OP1,P1,1,3,2025-05-10 08:00:00,2025-05-10 10:30:00
10,1,1,100,S,OP1,P1,1,3,2025-05-10 09:00:00,2025-05-10 10:00:00
10,1,1,101,S,HOSP,P1,2,3,2025-05-12 08:00:00,2025-05-12 08:59:42
20,2,1,200,S,OP1,P2,,,2025-05-20 08:00:00,
30,3,,,S,ZZZ,,,,2025-05-31 00:00:00,2025-05-31 00:00:00
40,1,1,400,S,OP1,P1,1,1,2025-05-31 00:00:01,2025-05-31 01:00:00
""",
    "charges": """
10,1,1,100,S,NIGHT,2,300,2025-05-10 09:00:00,300
10,1,1,100,S,HOSP,1,1000,2025-05-10 09:00:00,1000
10,1,1,100,S,ANES,1,500,2025-05-10 09:00:00,500
10,1,1,100,S,OP1,1,2000,2025-05-10 09:00:00,2000
10,1,1,100,S,PLAN,1,100,2025-05-10 09:00:00,100
10,1,1,100,S,T12,1,12,2025-05-10 09:00:00,12
10,1,1,100,S,T14,1,14,2025-05-10 09:00:00,14
10,1,1,100,S,T16,1,16,2025-05-10 09:00:00,16
10,1,1,100,M,GAUZE,3,10,2025-05-10 09:00:00,
10,1,1,100,S,LAB,1,80,2025-04-01 09:00:00,80
10,1,1,101,S,HOSP,1,400,2025-05-12 08:00:00,400
20,2,1,200,S,OP1,1,1500,2025-05-20 09:00:00,1500
""",
    "services": """
S,NIGHT,PERNOITE,,
S,HOSP,VALOR HOSPITAL,,
S,ANES,ANESTESISTA,,
S,OP1,ARTROSCOPIA,3000,10
S,LAB,EXAME,500,10
S,PLAN,CNV,,
S,T12,ANEST_12%,,
S,T14,"IMPOST_14,33%",,
S,T16,"IMPOST_16,5%",,
M,GAUZE,GAZE,,
""",
    "service_orders": """
1,100,P1,10,FIRST,1
1,101,P1,10,REVISION,3
1,200,P2,20,FIRST,2
""",
    "stock_moves": """
1,1,1,S2,10,2025-05-10 09:00:00
1,1,1,E4,2,2025-05-11 09:00:00
1,1,1,E1,99,2025-05-11 09:00:00
1,2,1,S2,4,2025-05-20 09:00:00
1,2,1,E4,4,2025-05-21 09:00:00
1,3,1,S2,7,2025-05-10 09:00:00
""",
    "stock_requests": """
1,1,10,1
1,2,20,2
1,3,X,1
""",
    "materials": "1,25",
    "payers": """
P1,PLAN A
P2,PARTICULAR
""",
    "patients": """
1,Patient A
2,Patient B
""",
    "providers": """
1, dr levy ,Provider One
2,,Provider Two
3,DR C,Provider Three
""",
    "admissions": """
10,1,2025-05-10 06:00:00,2025-05-10 16:00:00
20,2,2025-05-20 06:00:00,2025-05-20 06:00:00
30,3,2025-05-31 00:00:00,
""",
}


def _value(text: str, data_type):
    if text == "":
        return None
    if isinstance(data_type, LongType):
        return int(text)
    if isinstance(data_type, DecimalType):
        return Decimal(text)
    if isinstance(data_type, TimestampNTZType):
        return datetime.fromisoformat(text)
    return text


def rows(name: str) -> list[tuple]:
    schema = SCHEMAS[name]
    reader = csv.reader(io.StringIO(TABLES_CSV[name].strip()))
    return [tuple(_value(v, f.dataType) for v, f in zip(r, schema.fields)) for r in reader]


def golden_tables(spark, overrides: dict[str, list[tuple]] | None = None):
    data = {n: rows(n) for n in SCHEMAS}
    data.update(overrides or {})
    return frames(spark, {n: spark.createDataFrame(r, SCHEMAS[n]) for n, r in data.items()})


def write_golden(spark, folder: str) -> None:
    """Store the hospital's tables as Parquet under ``folder``."""
    tables = golden_tables(spark)
    for name in SCHEMAS:
        tables.table(name).write.parquet(f"{folder}/{name}.parquet")
