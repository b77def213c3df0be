"""Parse URLs and match them against manually defined allow and block rules."""

import string
from collections.abc import Sequence
from typing import Literal, NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    get,
    lit,
    regexp_extract,
    regexp_replace,
    struct,
    substring_index,
    translate,
    when,
)

from tillmark.llm.expressions import nested_literal, let

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"

# Common multi-label public suffixes. For any other host, the suffix is its last label.
COMPOUND_SUFFIXES = (
    "ac.uk co.uk gov.uk org.uk com.au net.au org.au com.br com.cn co.in co.jp co.kr com.mx co.nz "
    "com.tr co.za blogspot.com github.io herokuapp.com netlify.app wordpress.com"
).split()


class UrlRule(NamedTuple):
    """An allow or block rule for URLs on `host` or its subdomains with the path prefix `path`."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def extract_host(url: Column) -> Column:
    """Return the ASCII-lowercased host between the first '://' and '/', '?' or '#', else ''."""
    host = regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 1)
    return translate(host, string.ascii_uppercase, string.ascii_lowercase)


def extract_path(url: Column) -> Column:
    """Return the URL path without the query string or fragment, or '' if there is no path."""
    return regexp_extract(coalesce(url, lit("")), _HOST_AND_PATH, 2)


def extract_domain_parts(
    host: Column, suffixes: Sequence[str] = COMPOUND_SUFFIXES
) -> dict[str, Column]:
    """Extract a host's public `suffix` and registered `domain`.

    Ignores user info, port and a trailing dot. An IP address is its own domain, with suffix ''.
    """
    hostname = regexp_replace(host, r"(?s)^.*@|\.?(:[0-9]*)?\z", "")
    max_depth = max((suffix.count(".") + 1 for suffix in suffixes), default=1)
    suffix, domain = (substring_index(hostname, ".", -depth) for depth in (1, 2))
    for depth in range(2, max_depth + 1):
        candidate = substring_index(hostname, ".", -depth)
        is_suffix = candidate.isin(*suffixes)
        suffix = when(is_suffix, candidate).otherwise(suffix)
        domain = when(is_suffix, substring_index(hostname, ".", -depth - 1)).otherwise(
            domain
        )
    is_ip_address = hostname.rlike(r"^(\[.*\]|[0-9.]+)$")
    return {
        "suffix": when(is_ip_address, "").otherwise(suffix),
        "domain": when(is_ip_address, hostname).otherwise(domain),
    }


def longest_matching_rule(
    host: Column, path: Column, rules: Sequence[UrlRule]
) -> Column:
    """Return the longest matching rule as a struct, or null. Ties go to the first rule listed."""
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_dicts = [
        rule._replace(host=rule.host.lower())._asdict() for rule in sorted_rules
    ]
    rule_array = nested_literal(
        rule_dicts, "array<struct<verdict:string,host:string,path:string>>"
    )

    def find_matching_rules(url: Column) -> Column:
        return F.filter(
            rule_array,
            lambda rule: url["host"].endswith(concat(lit("."), rule["host"]))
            & url["path"].startswith(rule["path"]),
        )

    url = struct(concat(lit("."), host).alias("host"), path.alias("path"))
    return get(let(url, find_matching_rules), 0)
