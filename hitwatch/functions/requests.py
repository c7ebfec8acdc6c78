"""Request-level expressions for logins, page views, bandwidth and the client's network."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# HTTP status of a failed login, and the resource and status of a successful one.
FAILED_LOGIN_STATUS = 401
LOGIN_RESOURCE = "/login"
LOGIN_STATUS = 200


def is_failed_login() -> Column:
    """Return true for a failed login on any resource."""
    return F.col("status") == FAILED_LOGIN_STATUS


def is_successful_login() -> Column:
    """Return true for a successful request to the login page."""
    return (F.col("status") == LOGIN_STATUS) & (F.col("resource") == LOGIN_RESOURCE)


def is_page_view() -> Column:
    """Return true for a page request with status 200 or 304, excluding images, scripts and errors."""
    resource = F.col("resource")
    return F.col("status").isin(200, 304) & (
        resource.endswith("/") | resource.endswith(".html")
    )


def total(amount: Column | str) -> Column:
    """Sum `amount`, returning 0 instead of null when there are no non-null values."""
    return F.coalesce(F.sum(amount), F.lit(0))


def extract_network(host: Column | str) -> Column:
    """Extract the network prefix or domain of a host.

    Returns the first three components of an IPv4 or IPv6 address, or the last two labels of a hostname.
    """
    lowercase_host = F.translate(host, ascii_uppercase, ascii_lowercase)
    return (
        F.when(
            lowercase_host.rlike(r"\A\d+\.\d+\.\d+\.\d+\z"),
            F.substring_index(lowercase_host, ".", 3),
        )
        .when(lowercase_host.contains(":"), F.substring_index(lowercase_host, ":", 3))
        .otherwise(F.substring_index(lowercase_host, ".", -2))
    )
