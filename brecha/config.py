"""Monitor parameters: thresholds, name lists, ticker pairs and time zone.

Every operator takes a :class:`MonitorConfig` so a deployment can change a
threshold or a venue list without touching code. The defaults describe the
tables this library is built against.
"""

from __future__ import annotations

from dataclasses import dataclass

# Source labels written into ``source_reference``.
SOURCE_OFFICIAL = "BCRA"
SOURCE_OTHER = "Criptoya - USD"
SOURCE_CRYPTO = "Criptoya - Cripto"
SOURCE_MEP = "Criptoya - MEP"
SOURCE_CCL = "Yahoo Finance"

# Names of the two official benchmark rates and their benchmark columns.
OFFICIAL_RETAILER = "Official Retailer Dollar"
OFFICIAL_WHOLESALE = "Official Wholesale Dollar"


@dataclass(frozen=True)
class SharePair:
    """A dual-listed share: local ticker, foreign ticker, shares per foreign unit."""

    label: str
    local: str
    foreign: str
    ratio: float


@dataclass(frozen=True)
class MonitorConfig:
    # Gap thresholds: gap over average MEP, over official wholesale, cross-exchange arbitrage.
    mep_gap_threshold: float = 0.03
    official_gap_threshold: float = 0.45
    arbitrage_threshold: float = 0.01
    # Change thresholds: bid, wholesale gap, MEP gap.
    bid_change_threshold: float = 0.01
    wholesale_gap_change_threshold: float = 0.015
    mep_gap_change_threshold: float = 0.03

    # Crypto venues whose quotes count as the market's headline exchanges.
    top_exchanges: tuple[str, ...] = (
        "Zorzal", "Carpincho", "Hornero", "Yaguarete", "Tero", "Nandu",
        "Coati", "Pampa Coin", "Vizcacha", "Tucan Cash", "Quirquincho",
    )
    # Names that never appear in the report or in alerts.
    unreported_names: tuple[str, ...] = ("Tourist Dollar", "Saving Dollar")
    # Extra crypto venue shown in the report next to the top exchanges.
    report_extra_names: tuple[str, ...] = ("Zorzal P2P",)

    # Official indicators kept: idVariable -> rate name.
    official_indicators: tuple[tuple[int, str], ...] = (
        (4, OFFICIAL_RETAILER),
        (5, OFFICIAL_WHOLESALE),
    )
    # Dollar payload keys -> rate name and description.
    other_rates: tuple[tuple[str, str, str], ...] = (
        ("ahorro", "Saving Dollar", "Official retail dollar plus taxes for savers"),
        ("tarjeta", "Tourist Dollar", "Official retail dollar plus taxes for card spending abroad"),
        ("blue", "Black Market Dollar", "Informal street dollar"),
    )
    # Bonds whose MEP quotes are kept, and settlement terms -> name suffix.
    mep_bonds: tuple[str, ...] = ("ax29", "gz31", "letq")
    mep_terms: tuple[tuple[str, str], ...] = (("ci", "CI"), ("24hs", "24 hs"))
    # Top-level keys the dollar loader understands.
    dollar_keys: tuple[str, ...] = ("ahorro", "tarjeta", "blue", "mep")

    # Price-bar tickers in download order; the first one is the alignment anchor.
    tickers: tuple[str, ...] = ("TRBO.BA", "TRBO", "PTRX.BA", "PTRX", "ENRG.BA", "ENRG")
    share_pairs: tuple[SharePair, ...] = (
        SharePair("TRBO", "TRBO.BA", "TRBO", 10.0),
        SharePair("PTRX", "PTRX.BA", "PTRX", 1.0),
        SharePair("ENRG", "ENRG.BA", "ENRG", 25.0),
    )

    crypto_description: str = "USDT/ARS quote at a crypto exchange"
    mep_description: str = "Dollar implied by buying a bond in pesos and selling it in dollars"
    ccl_description: str = "Dollar implied by a share listed both locally and abroad"

    # Wall-clock zone of updated_at and processed_at.
    local_tz: str = "America/Argentina/Buenos_Aires"
    # Freshness limits per source, in seconds: crypto 30 minutes, official 1 day.
    freshness_limits: tuple[tuple[str, int], ...] = (
        (SOURCE_CRYPTO, 30 * 60),
        (SOURCE_OFFICIAL, 24 * 60 * 60),
    )
    # Polling cadence and schedule used to sample the tick stream.
    slot_minutes: int = 30
    schedule_weekdays: tuple[int, ...] = (1, 2, 3, 4, 5)  # ISO weekday, Monday = 1
    schedule_first_slot: str = "14:00"
    schedule_last_slot: str = "21:30"
    # A tick is late when it arrives more than this many seconds after its quote time.
    late_tick_seconds: int = 5 * 60
    # Upper bound on tick lateness; used as the stream watermark delay.
    max_tick_delay: str = "8 hours"
    # Time bucket used to split each rate's series when chaining previous
    # observations (see operators.lagging); any date_trunc unit works.
    lag_bucket: str = "day"


DEFAULT = MonitorConfig()
