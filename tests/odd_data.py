"""Generate a small dataset of mostly edge cases. All names, IDs and corrupt data are synthetic."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from tripledger.functions.text import NULL_TOKENS
from tripledger.schema import DECLARED_HEADERS, FEEDS, TICKETS, Feed
from tripledger.sources.dataset import ARCHIVE_TABLE, table_path

NBSP = "\N{NO-BREAK SPACE}"

_EDGE_CASE_IDS = (
    "| |x|7.9|7e0| 7 |+7|-1|-0.5|12,0|1e3|1000|9007199254740993|9007199254740992|"
    "9223372036854775807|9223372036854775808|-9223372036854775808|٧"
).split("|")
_EDGE_CASE_AMOUNTS = (
    "| |-|abc|inf|NaN|0,00|-0,00|-7,50|,5|40,|1,005|-1,005|12.50|12,5|1.234,56|1e3|2,5E2| 9,00 |"
    "R$ 9,00|50000,00|99999999,99|99999999,995|-100000000|9999999999999999,99|1e16|1e400"
).split("|")
_EDGE_CASE_DATES = (
    "|5/3/2025|05/03/25|2025-03-05|05/03/2025 10:00| 05/03/2025|31/02/2025|29/02/2024|00/01/2025|"
    "01/01/0000|31/12/2019|01/01/2027"
).split("|")
_CITIES = f"Açaí|ACAI| açaí{NBSP}|Acaí |Acai!|Aca|Acaa|Ocai|Brejo|Brejão|Cedro|Dunas|𝒜cai|ｚ|| |a"
_NAMES = "ANA LUZ|Ana Luz |ANA LÚZ|ANA LUS|ANA LU|ANA L|BIA MAR|BIA MARA|CAIO|NOME RESERVADO|| "
_AGENCIES = "Águas|Águas|Águas|ÁGUAS|aguas |Faróis|Mapas|Pontes|Ventos|Zelo|𝒵elo|"
_STATES = "Norte|Norte|NORTE|Sul|Sul |Oeste|" + "E" * 41
_TEXTS = (
    'plain|a;b|say "hi"|"|two\nlines|gap\n\nhere|c:\\| NA|Null|#1|' + "long text " * 401
)
_VALUES_BY_COLUMN = {
    "agency_code": "1|2|3| ",
    "agency_name": _AGENCIES,
    "paying_agency": _AGENCIES,
    "traveler_tax_id": "***1**|***2**|***3**|***4**|***5**|***6**|",
    "traveler_name": _NAMES,
    "status": "Realizada|Realizada|REALIZADA|Não realizada",
    "urgent": "SIM|Sim |NÃO|nao|Sem informação",
    "origin": _CITIES,
    "destination": _CITIES,
    "origin_state": _STATES,
    "destination_state": _STATES,
    "transport_mode": "Aéreo|AEREO|aéreo |Rodoviário|Fluvial|",
    "payment_type": "DIÁRIAS|Diárias |DIARIAS|PASSAGEM|RESTITUIÇÃO|",
    "leg_sequence": "1|2|3|4|5|6|02|2.0|2º|-1|4095|4096|9000|2147483647|2147483648",
    "reason": _TEXTS,
}


def _generate_cell(rng: random.Random, column: str) -> str | None:
    if rng.random() < 0.08:
        return None
    is_edge_case = rng.random() < 0.25
    if column == "trip_id":
        trip_id = 7 if rng.random() < 0.33 else rng.randrange(150)
        return (
            rng.choice(_EDGE_CASE_IDS)
            if is_edge_case
            else str(trip_id).zfill(rng.choice([1, 3, 19, 19, 21]))
        )
    if column.endswith(("amount", "fare", "fee", "count")):
        valid_amount = f"{rng.randrange(40) ** 3},{rng.choice(['00', '33', '50'])}"
        return rng.choice(_EDGE_CASE_AMOUNTS) if is_edge_case else valid_amount
    if column.endswith("date"):
        base_date = datetime(*rng.choice([(2024, 12, 27), (2025, 6, 26)]))
        valid_date = base_date + timedelta(
            rng.randrange(10) + 4 * column.startswith("end")
        )
        return (
            rng.choice(_EDGE_CASE_DATES) if is_edge_case else f"{valid_date:%d/%m/%Y}"
        )
    return rng.choice(_VALUES_BY_COLUMN.get(column, "one|two|três| ").split("|"))


def _generate_raw_table(rng: random.Random, feed: Feed, num_rows: int) -> pa.Table:
    """Generate a raw table whose row IDs, load IDs, load times and row order are uncorrelated."""
    timestamps = [
        datetime(*base_date) + timedelta(days=days, microseconds=micros)
        for base_date in [(2024, 6, 1), (2025, 1, 1), (2025, 7, 1), (2025, 11, 1)]
        for days in (0, 35)
        for micros in (-1, 0, 1)
    ]
    row_ids = [
        -(2**63),
        2**62,
        2**62 + 1,
        *rng.sample(range(-500, 5000), num_rows),
    ][:num_rows]
    rng.shuffle(row_ids)
    rows = [
        {
            "row_id": row_id,
            "load_id": rng.choice([-1, 0, 3, 10]),
            "loaded_at": rng.choice(timestamps),
            **{column: _generate_cell(rng, column) for column in feed.cells},
        }
        for row_id in row_ids
    ]
    for duplicate in rng.sample(rows, num_rows // 6):
        original = rng.choice(rows)
        duplicate.update({column: original[column] for column in feed.cells})
    return pa.Table.from_pylist(rows, to_arrow_schema(feed.raw_schema))


def generate_csv(rng: random.Random, feed: Feed, num_records: int) -> bytes:
    """Generate a CSV with a shuffled, noisy header, mixed line endings and some malformed rows."""

    def format_line(cells: list[str]) -> str:
        quoted = (
            (
                '"'
                + cell.replace('"', '""').replace("\n", rng.choice(["\n", "\r\n"]))
                + '"'
                if set(cell) & set('";\n') or rng.random() < 0.4
                else cell
            )
            for cell in cells
        )
        return ";".join(quoted) + rng.choice(["\n", "\r\n", "\r\n", "\n\r\n"])

    declared_columns = (
        (header, column)
        for column, header in DECLARED_HEADERS.items()
        if column in feed.cells
    )
    columns = [pair for pair in declared_columns if rng.random() < 0.93]
    extra_headers = [
        "Razão",
        "razão",
        "a.b `c`",
        "status",
        "ROW_ID",
        "path",
        "",
        "x;y",
        "${a,b}",
    ]
    columns += [
        (header, "reason") for header in rng.sample(extra_headers, 2)
    ] + columns[:1]
    if feed is TICKETS and rng.random() < 0.7:
        columns.append(("Valor", "fare"))
    rng.shuffle(columns)

    header_formats = ["{}", "{}", "{} ", '"{}"', NBSP + "{}"]
    lines = [
        format_line(
            [rng.choice(header_formats).format(header) for header, _ in columns]
        )
    ]
    for _ in range(num_records):
        cells = [
            _generate_cell(rng, column) or rng.choice(NULL_TOKENS)
            for _, column in columns
        ]
        lines.append(
            format_line(
                rng.choice([*[cells] * 12, cells[:-2], [*cells, ""], [" "], [""]])
            )
        )
    text = rng.choice(["", "", "\r\n"]) + "".join(lines)
    text = text.rstrip("\r\n") if rng.random() < 0.3 else text
    return rng.choice([b"", b"\xef\xbb\xbf"]) + text.encode("latin-1", "replace")


def _generate_archive(rng: random.Random, deliveries: int) -> pa.Table:
    files = [
        (
            delivery_id,
            feed.file_name(2025),
            generate_csv(rng, feed, rng.choice([0, 15, 30])),
        )
        for delivery_id in range(deliveries)
        for feed in FEEDS
    ]
    if deliveries:
        files += [
            (0, *files[0][1:]),
            (1, "2025_Viagem.csv", b'a;b\n1;"cut off'),
            (-5, "2025_Trecho.csv", b""),
            (-5, "2025_Pagamento.csv", b"\xef\xbb\xbf\r\n\n"),
            (-5, "2025_viagem.csv", b"a\n1\n"),
            (90, "2024_Viagem.csv", b"a\n1\n"),
            (91, "_hidden", b""),
            (92, "../2025_Viagem.csv", b"a\n1\n"),
            (93, "2025_Viagem.csv.gz", b"not gzip"),
        ]
    return pa.table(
        {
            "file_id": pa.array(rng.sample(range(-10, 200), len(files)), pa.int64()),
            "delivery_id": pa.array([file[0] for file in files], pa.int64()),
            "delivered_at": pa.array(
                [datetime(2026, 1, 1)] * len(files), pa.timestamp("us")
            ),
            "file_name": pa.array([file[1] for file in files], pa.string()),
            "file_bytes": pa.array([file[2] for file in files], pa.binary()),
        }
    )


def write_data_set(
    data_dir: str, rows: int = 600, deliveries: int = 4, seed: int = 0
) -> str:
    rng = random.Random(seed)
    for feed in FEEDS:
        pq.write_table(
            _generate_raw_table(rng, feed, rows), table_path(data_dir, feed.raw_table)
        )
    pq.write_table(
        _generate_archive(rng, deliveries), table_path(data_dir, ARCHIVE_TABLE)
    )
    return data_dir
