"""Definitions of the four travel export feeds and their raw and silver table schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from tripledger.functions.money import AMOUNT_TYPE

TRIP_TOTAL_TYPE = DecimalType(20, 2)
TRIP_DATES = ("start_date", "end_date")
TRIP_AMOUNTS = ("per_diem_amount", "ticket_amount", "refund_amount", "other_amount")

# Placeholder that replaces the names of confidential travelers in the exports.
WITHHELD_NAME = "NOME RESERVADO"

# Metadata columns added to every raw row at ingestion. A lower row_id means an earlier arrival.
INGEST_METADATA_TYPES = {
    "row_id": LongType(),
    "load_id": LongType(),
    "loaded_at": TimestampNTZType(),
}
# The hidden partition column of a raw table. A partition holds one load or, after compaction,
# all loads since the previous partition.
LAST_LOAD_KEY = "last_load_id"

# Data types of the non-string silver columns.
_SILVER_TYPES: dict[str, DataType] = {
    **dict.fromkeys(TRIP_DATES, DateType()),
    **dict.fromkeys((*TRIP_AMOUNTS, "amount", "fare"), AMOUNT_TYPE),
    "duration_days": LongType(),
    "total_amount": TRIP_TOTAL_TYPE,
    "trip_key": LongType(),
}


def _build_schema(
    columns: tuple[str, ...], types: Mapping[str, DataType]
) -> StructType:
    return StructType(
        [StructField(name, types.get(name, StringType())) for name in columns]
    )


@dataclass(frozen=True, eq=False)
class Feed:
    """An export file type and its target tables."""

    name: str
    file_stem: str
    cells: tuple[str, ...]
    """The string columns of the raw table."""
    silver_columns: tuple[str, ...]
    headers: Mapping[str, str]
    """Mapping from raw column name to export header."""
    fallback_headers: Mapping[str, str] = field(default_factory=dict)
    """Headers to use when the primary header is missing or its value is null."""

    @property
    def raw_table(self) -> str:
        return f"raw_{self.name}"

    @property
    def silver_table(self) -> str:
        return f"silver_{self.name}"

    @property
    def declared_table(self) -> str:
        return f"declared_{self.name}"

    @property
    def raw_schema(self) -> StructType:
        return _build_schema(
            (*INGEST_METADATA_TYPES, *self.cells), INGEST_METADATA_TYPES
        )

    @property
    def silver_schema(self) -> StructType:
        return _build_schema(self.silver_columns, _SILVER_TYPES)

    def file_name(self, year: int) -> str:
        return f"{year}_{self.file_stem}.csv"


# File stems and headers match the spelling in the source exports.
TRIP_ID_HEADER = "Identificador do processo de viagem"

_TRIP_HEADERS = {
    "trip_id": TRIP_ID_HEADER,
    "proposal_number": "Número da Proposta (PCDP)",
    "status": "Situação",
    "urgent": "Viagem Urgente",
    "agency_code": "Código do órgão superior",
    "agency_name": "Nome do órgão superior",
    "traveler_name": "Nome",
    "job_title": "Cargo",
    "start_date": "Período - Data de início",
    "end_date": "Período - Data de fim",
    "destinations": "Destinos",
    "reason": "Motivo",
    "per_diem_amount": "Valor diárias",
    "ticket_amount": "Valor passagens",
    "refund_amount": "Valor devolução",
    "other_amount": "Valor outros gastos",
}

TRIPS = Feed(
    name="trips",
    file_stem="Viagem",
    cells=(
        "trip_id",
        "proposal_number",
        "status",
        "urgent",
        "agency_code",
        "agency_name",
        "traveler_tax_id",
        "traveler_name",
        "job_title",
        "job_role",
        *TRIP_DATES,
        "destinations",
        "reason",
        *TRIP_AMOUNTS,
    ),
    silver_columns=(*_TRIP_HEADERS, "duration_days", "total_amount", "trip_key"),
    headers=_TRIP_HEADERS,
)

LEGS = Feed(
    name="legs",
    file_stem="Trecho",
    cells=(
        "trip_id",
        "leg_sequence",
        "origin_date",
        "origin_state",
        "origin",
        "destination_date",
        "destination_state",
        "destination",
        "transport_mode",
        "per_diem_count",
    ),
    silver_columns=(
        "trip_key",
        "origin",
        "destination",
        "destination_state",
        "transport_mode",
    ),
    headers={
        "trip_id": TRIP_ID_HEADER,
        "origin": "Origem - Cidade",
        "destination": "Destino - Cidade",
        "destination_state": "Destino - UF",
        "transport_mode": "Meio de transporte",
    },
)

PAYMENTS = Feed(
    name="payments",
    file_stem="Pagamento",
    cells=(
        "trip_id",
        "proposal_number",
        "paying_agency",
        "paying_unit",
        "payment_type",
        "amount",
    ),
    silver_columns=("trip_key", "payment_type", "amount"),
    headers={
        "trip_id": TRIP_ID_HEADER,
        "payment_type": "Tipo de pagamento",
        "amount": "Valor",
    },
)

TICKETS = Feed(
    name="tickets",
    file_stem="Passagem",
    cells=(
        "trip_id",
        "transport_mode",
        "origin_country",
        "origin_state",
        "origin",
        "destination_country",
        "destination_state",
        "destination",
        "fare",
        "service_fee",
        "issue_date",
    ),
    silver_columns=("trip_key", "fare"),
    headers={"trip_id": TRIP_ID_HEADER, "fare": "Valor da passagem"},
    fallback_headers={"fare": "Valor"},
)

CHILD_FEEDS = (LEGS, PAYMENTS, TICKETS)
FEEDS = (TRIPS, *CHILD_FEEDS)

# Adds headers for the columns that only the declared model reads. Loading them is opt-in.
DECLARED_HEADERS = {
    **{column: header for feed in FEEDS for column, header in feed.headers.items()},
    "leg_sequence": "Ordem do trecho",
    "origin_date": "Origem - Data",
    "destination_date": "Destino - Data",
    "origin_state": "Origem - UF",
    "origin_country": "Origem - País",
    "destination_country": "Destino - País",
    "per_diem_count": "Quantidade de diárias",
    "paying_agency": "Órgão pagador",
    "paying_unit": "Unidade pagadora",
    "service_fee": "Taxa de serviço",
    "issue_date": "Data de emissão",
}
