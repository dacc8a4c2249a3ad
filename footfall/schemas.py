"""Schema definitions for events and all tables, including the star schema's constraints."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

# A message's position in the partitioned log. Rows with the same MESSAGE_KEY are duplicates.
MESSAGE_METADATA_FIELDS = {
    "msg_partition": "int",
    "msg_offset": "bigint",
    "msg_time": "timestamp_ntz",
}
MESSAGE_KEY = ("msg_partition", "msg_offset")
ARRIVAL_ORDER = ("msg_time", "msg_partition", "msg_offset")

# Fields of the shop's JSON event payload, in the order the producer sends them.
EVENT_FIELDS = {
    "id": "string",
    "time_stamp": "bigint",
    "ip": "string",
    "user_agent": "string",
    "resolution": "string",
    "device_id": "string",
    "api_version": "string",
    "store_id": "string",
    "local_time": "string",
    "show_recommendation": "boolean",
    "current_url": "string",
    "referrer_url": "string",
    "email_address": "string",
    "collection": "string",
    "product_id": "string",
    "option": "array<map<string,string>>",
}

# Fact table columns, excluding ingested_at, which is added at load time.
FACT_FIELDS = {
    "view_id": "string",
    "date_key": "bigint",
    "product_key": "bigint",
    "store_key": "bigint",
    "location_key": "bigint",
    "device_key": "bigint",
    "referrer_key": "bigint",
    "event_ts": "timestamp_ntz",
    "event_hour": "int",
    "time_stamp": "bigint",
    "current_url": "string",
    "referrer_url": "string",
    "ip_address": "string",
    "collection": "string",
    "api_version": "string",
}


def to_ddl(columns: Mapping[str, str]) -> str:
    """Render column names and types as a Spark DDL schema string."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in columns.items())


@dataclass(frozen=True, eq=False)
class TableSpec:
    """A table's schema and constraints.

    ``natural_key`` is the business key used to check whether a row already exists. ``required``
    columns are non-nullable. In star schema tables, the first column is the primary key.
    """

    name: str
    columns: Mapping[str, str]
    natural_key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()

    @property
    def primary_key(self) -> str:
        return next(iter(self.columns))

    @property
    def has_surrogate_key(self) -> bool:
        return self.natural_key != (self.primary_key,)


DIM_DATE = TableSpec(
    "dim_date",
    {"date_key": "bigint", "year": "int", "month": "int", "day": "int", "hour": "int"},
    natural_key=("date_key",),
    required=("date_key",),
)
DIM_PRODUCT = TableSpec(
    "dim_product",
    {"product_key": "bigint", "product_id": "string"},
    natural_key=("product_id",),
    required=("product_key", "product_id"),
)
DIM_STORE = TableSpec(
    "dim_store",
    {"store_key": "bigint", "store_id": "string"},
    natural_key=("store_id",),
    required=("store_key", "store_id"),
)
DIM_LOCATION = TableSpec(
    "dim_location",
    {
        "location_key": "bigint",
        "ip_address": "string",
        "country_code": "string",
        "country_name": "string",
        "domain": "string",
    },
    natural_key=("ip_address",),
    required=("location_key",),
)
DIM_DEVICE = TableSpec(
    "dim_device",
    {
        "device_key": "bigint",
        "browser": "string",
        "os": "string",
        "device_type": "string",
    },
    natural_key=("browser", "os", "device_type"),
    required=("device_key", "browser", "os", "device_type"),
)
DIM_REFERRER = TableSpec(
    "dim_referrer",
    {"referrer_key": "bigint", "referrer_domain": "string"},
    natural_key=("referrer_domain",),
    required=("referrer_key", "referrer_domain"),
)
FACT = TableSpec(
    "fact_product_view",
    {**FACT_FIELDS, "ingested_at": "timestamp_ntz"},
    natural_key=("view_id",),
    required=("view_id", "ingested_at"),
)

SURROGATE_KEY_DIMENSIONS = (
    DIM_PRODUCT,
    DIM_STORE,
    DIM_LOCATION,
    DIM_DEVICE,
    DIM_REFERRER,
)
DIMENSIONS = (DIM_DATE, *SURROGATE_KEY_DIMENSIONS)
STAR_TABLES = (*DIMENSIONS, FACT)

# Input tables for a load.
MESSAGES = TableSpec(
    "view_messages",
    {**MESSAGE_METADATA_FIELDS, "value": "binary"},
    natural_key=MESSAGE_KEY,
)
EVENTS = TableSpec(
    "view_events", {**EVENT_FIELDS, **MESSAGE_METADATA_FIELDS}, natural_key=MESSAGE_KEY
)
STAGED_FACTS = TableSpec(
    "staged_facts",
    {**FACT_FIELDS, **MESSAGE_METADATA_FIELDS},
    natural_key=("view_id",),
    required=("view_id",),
)
AGENT_RULES = TableSpec(
    "agent_rules",
    {"rule_id": "bigint", "facet": "string", "regex": "string", "label": "string"},
    natural_key=("rule_id",),
)

# Dead-letter tables for records rejected during a load.
QUARANTINE = TableSpec(
    "quarantine", {**MESSAGES.columns, "reason": "string"}, natural_key=MESSAGE_KEY
)
REJECTED_EVENTS = TableSpec("rejected_events", EVENTS.columns, natural_key=MESSAGE_KEY)
REJECTED_FACTS = TableSpec(
    "rejected_facts",
    {**STAGED_FACTS.columns, "broken_constraints": "array<string>"},
    natural_key=MESSAGE_KEY,
)

TABLES = {
    spec.name: spec
    for spec in (
        *STAR_TABLES,
        MESSAGES,
        EVENTS,
        STAGED_FACTS,
        AGENT_RULES,
        QUARANTINE,
        REJECTED_EVENTS,
        REJECTED_FACTS,
    )
}
