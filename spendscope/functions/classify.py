"""Media and channel labels as native Column expressions.

Keyword rules search the lower-cased name for substrings (no trimming or
Unicode folding); a NULL name matches nothing. Rules are tried in order and
the first match wins, which is a ``when`` chain without ``otherwise``.
"""

from __future__ import annotations

from functools import lru_cache, reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendscope.config import ChannelRules, KeywordRule, MediaRules


def keyword_match(lowered: Column, rule: KeywordRule) -> Column:
    hit = reduce(lambda a, b: a | b, [lowered.contains(k) for k in rule.any_of])
    for k in rule.none_of:
        hit = hit & ~lowered.contains(k)
    return hit


def first_keyword_label(name: Column, rules: tuple[KeywordRule, ...]) -> Column:
    """Label of the first rule whose keywords the name contains, else NULL."""
    lowered = F.lower(name)
    chain = None
    for rule in rules:
        cond = keyword_match(lowered, rule)
        chain = F.when(cond, F.lit(rule.label)) if chain is None else chain.when(cond, F.lit(rule.label))
    return chain if chain is not None else F.lit(None).cast("string")


def media_by_ad_group_name(name: Column, rules: MediaRules) -> Column:
    return first_keyword_label(name, rules.ad_group_name)


def media_by_campaign_name(name: Column, rules: MediaRules) -> Column:
    return first_keyword_label(name, rules.campaign_name)


def media_by_campaign_id(campaign_id: Column, rules: MediaRules) -> Column:
    """Exact campaign-id mapping; long id lists become a hash-set lookup."""
    chain = None
    for label, ids in rules.campaign_id:
        cond = campaign_id.isin(list(ids))
        chain = F.when(cond, F.lit(label)) if chain is None else chain.when(cond, F.lit(label))
    return chain if chain is not None else F.lit(None).cast("string")


def media_label(
    ad_group_media: Column, campaign_name_media: Column, campaign_id: Column, rules: MediaRules
) -> Column:
    """Ad-group rule, then campaign-name rule, then campaign-id rule, then the
    default label. The two name parts are usually computed once per dimension
    row (see ``operators.media``)."""
    return F.coalesce(
        ad_group_media, campaign_name_media, media_by_campaign_id(campaign_id, rules), F.lit(rules.default)
    )


def channel_by_code(code: Column, rules: ChannelRules) -> Column:
    chain = None
    for value, label in rules.codes:
        cond = code == F.lit(value)
        chain = F.when(cond, F.lit(label)) if chain is None else chain.when(cond, F.lit(label))
    return chain if chain is not None else F.lit(None).cast("string")


def channel_label(media: Column, code: Column, rules: ChannelRules, promoted: Column | None = None) -> Column:
    """Streaming-video media first, then (optionally) the connected-TV campaign
    flag, then the decoded channel code; unknown codes give NULL."""
    streaming = media.isin(list(rules.streaming_media))
    label = F.when(streaming, F.lit(rules.streaming_label))
    if promoted is not None:
        label = label.when(promoted, F.lit(rules.streaming_label))
    return label.otherwise(channel_by_code(code, rules))


def is_connected_tv(device_type_name: Column, rules: ChannelRules) -> Column:
    """Whole-name, case-insensitive equality; NULL never matches."""
    return F.lower(F.coalesce(device_type_name, F.lit(""))) == F.lit(rules.connected_tv_device)


# Rule chains are long expression trees; jobs that rebuild the fact many times
# in one process reuse the trees built for a column name and rule set.


@lru_cache(maxsize=64)
def media_by_ad_group_name_of(column: str, rules: MediaRules) -> Column:
    return media_by_ad_group_name(F.col(column), rules)


@lru_cache(maxsize=64)
def media_by_campaign_name_of(column: str, rules: MediaRules) -> Column:
    return media_by_campaign_name(F.col(column), rules)


@lru_cache(maxsize=64)
def media_label_of(ad_group_media: str, campaign_name_media: str, campaign_id: str, rules: MediaRules) -> Column:
    return media_label(F.col(ad_group_media), F.col(campaign_name_media), F.col(campaign_id), rules)


@lru_cache(maxsize=64)
def channel_label_of(media: str, code: str, rules: ChannelRules, promoted: str | None = None) -> Column:
    flag = None if promoted is None else F.coalesce(F.col(promoted), F.lit(False))
    return channel_label(F.col(media), F.col(code), rules, flag)
