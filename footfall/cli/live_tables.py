"""Registry of the live tables updated by ``footfall stream`` and read by ``footfall show``."""

from __future__ import annotations

from typing import NamedTuple

from footfall.streaming.cart_matches import ViewToCart
from footfall.streaming.clean_events import DeduplicatedEvents
from footfall.streaming.country_windows import CountryWindows
from footfall.streaming.event_archive import EventArchive
from footfall.streaming.ingest_monitor import IngestMonitor
from footfall.streaming.product_hours import HourlyProductViews
from footfall.streaming.visits import LiveVisits


class LiveTable(NamedTuple):
    """A streaming job class, its constructor options, and whether it consumes decoded events."""

    job: type
    options: tuple[str, ...] = ()
    wants_events: bool = False


LIVE_TABLES = {
    "events": LiveTable(EventArchive),
    "ingest-monitor": LiveTable(IngestMonitor),
    "product-hours": LiveTable(HourlyProductViews),
    "cart-matches": LiveTable(ViewToCart, wants_events=True),
    "clean-events": LiveTable(DeduplicatedEvents, ("star",), wants_events=True),
    "country-windows": LiveTable(CountryWindows, ("star",), wants_events=True),
    "visits": LiveTable(LiveVisits, wants_events=True),
}
