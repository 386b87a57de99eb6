"""Report settings: partners, reporting zone, media and channel rules, date ranges.

Everything a report depends on besides its input tables lives in one frozen
``ReportConfig``. Jobs take it as an argument, so a deployment with other
partners, another zone or other keyword rules only builds a new config.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import Column


@dataclass(frozen=True)
class KeywordRule:
    """A media label given when a lower-cased name contains any of ``any_of``
    and none of ``none_of``."""

    label: str
    any_of: tuple[str, ...]
    none_of: tuple[str, ...] = ()


@dataclass(frozen=True)
class MediaRules:
    """Ordered media rules: ad-group name first, then campaign name, then exact
    campaign ids. The first rule that matches wins."""

    ad_group_name: tuple[KeywordRule, ...]
    campaign_name: tuple[KeywordRule, ...]
    campaign_id: tuple[tuple[str, tuple[str, ...]], ...]
    default: str = "Not specified"


@dataclass(frozen=True)
class ChannelRules:
    """Streaming-video media map to ``streaming_label``; other rows decode the
    channel code. ``connected_tv_device`` is the lower-cased device type name
    that the optional connected-TV campaign rule looks for."""

    streaming_media: tuple[str, ...]
    codes: tuple[tuple[int, str], ...]
    streaming_label: str = "CTV/OTT"
    connected_tv_device: str = "connectedtv"


# Ad-group name keywords, in evaluation order: (label, keywords any of, keywords none of).
AD_GROUP_NAME_RULES = (
    KeywordRule("ABEMA", ("abema",)),
    KeywordRule("TVer", ("tver", "openpath")),
    KeywordRule("Hulu", ("hulu",)),
    KeywordRule("SP500+", ("sp500",)),
    KeywordRule("DAZN", ("dazn",)),
    KeywordRule("Netflix", ("netflix",)),
    KeywordRule("niconico", ("niconico",)),
    KeywordRule("Spotv", ("spotv",)),
    KeywordRule("GyaO", ("gyao",)),
    KeywordRule("Radiko", ("radiko",)),
    KeywordRule("Spotify", ("spotify",)),
    KeywordRule("GumGum", ("gumgum",)),
    KeywordRule("Ogury", ("ogury",)),
    KeywordRule("Open", ("open",), ("openpath",)),
    KeywordRule("SmartNews", ("smartnews",)),
    KeywordRule("Teads", ("teads",)),
    KeywordRule("Fluct", ("fluct",)),
)

# Campaign name keywords, in evaluation order, tried after every ad-group rule.
CAMPAIGN_NAME_RULES = (
    KeywordRule("TVer", ("tver",)),
    KeywordRule("Spotify", ("spotify",)),
    KeywordRule("Netflix", ("netflix",)),
    KeywordRule("Fluct", ("fluct",)),
    KeywordRule("Open", ("open",), ("openpath",)),
)

# Campaign ids of this deployment that carry a known media, tried last.
CAMPAIGN_ID_RULES = (
    ("LiveBoard", ("7zhqiv52l",)),
    ("Spotify", ("lmjip1hnr",)),
    ("Netflix", ("8gycgejk7", "48bj01pgu")),
    ("TVer", ("4nakqe9j3", "gy58jgfw2")),
    ("niconico", ("n8p9tuu2a",)),
    ("SP500+", ("bb3o36md0",)),
)

# Media reported as streaming video (channel 'CTV/OTT').
STREAMING_MEDIA = ("ABEMA", "DAZN", "GyaO", "Hulu", "Netflix", "Spotv", "TVer")

# Channel codes of the hourly source; any other code has no channel.
CHANNEL_CODES = (
    (0, "Other"),
    (1, "Display"),
    (2, "Video"),
    (3, "Audio"),
    (4, "CTV/TV"),
    (5, "NativeDisplay"),
    (6, "NativeVideo"),
    (7, "OutOfHome"),
)

# The partners this deployment reports on.
REPORTED_PARTNERS = ("pdjrizlyl", "mzsbmgc6g", "tscmlm7nk")


@dataclass(frozen=True)
class ReportConfig:
    """Settings shared by every job.

    ``history_start``/``history_end`` bound the stored daily fact (local days,
    both included); ``as_of`` is the reporting day for period KPIs.
    ``market_type`` is an optional rule on marketplace name and deal id: a
    Python function of the two columns, or the name of an SQL function that the
    session knows. Without it the fact's market type is NULL.
    """

    partners: tuple[str, ...] = REPORTED_PARTNERS
    local_zone: str = "Asia/Tokyo"
    history_start: dt.date = dt.date(2023, 1, 1)
    history_end: dt.date = dt.date(2025, 6, 30)
    as_of: dt.date = dt.date(2025, 5, 15)
    media: MediaRules = field(
        default_factory=lambda: MediaRules(AD_GROUP_NAME_RULES, CAMPAIGN_NAME_RULES, CAMPAIGN_ID_RULES)
    )
    channel: ChannelRules = field(default_factory=lambda: ChannelRules(STREAMING_MEDIA, CHANNEL_CODES))
    market_type: Callable[[Column, Column], Column] | str | None = None

    def with_(self, **changes) -> ReportConfig:
        return replace(self, **changes)


DEFAULT_CONFIG = ReportConfig()
