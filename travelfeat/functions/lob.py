"""Line-of-business normalisation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The twelve lob codes features are reported for, in their customary order.
LOB_CODES = ["df", "dh", "if", "ih", "bus", "cabs", "dhld", "ihld", "visa", "acme", "metro", "rails"]


def lob_pass1(lob_name: Column) -> Column:
    """Map raw lob text to a code by its wording alone.

    Lower-cased text, first match wins: containing 'cab' -> cabs; 'dom hld' ->
    dhld; 'intl hld' -> ihld; 'intl htl' -> ih; 'intl flt' -> if; 'dom htl' ->
    dh; 'dom flt' -> df; containing 'acme' -> acme; 'rail' -> rails;
    containing 'bus' -> bus; otherwise the lower-cased text. No trimming.
    """
    t = F.lower(lob_name)
    return (F.when(t.contains("cab"), F.lit("cabs"))
            .when(t == "dom hld", F.lit("dhld"))
            .when(t == "intl hld", F.lit("ihld"))
            .when(t == "intl htl", F.lit("ih"))
            .when(t == "intl flt", F.lit("if"))
            .when(t == "dom htl", F.lit("dh"))
            .when(t == "dom flt", F.lit("df"))
            .when(t.contains("acme"), F.lit("acme"))
            .when(t == "rail", F.lit("rails"))
            .when(t.contains("bus"), F.lit("bus"))
            .otherwise(t))


def normalise_lob(lob_name: Column, country_code: Column | None = None) -> Column:
    """Pass 1, then resolve generic labels by destination country.

    'hol' -> ihld / dhld, 'hotels' -> ih / dh, 'flights' -> if / df, the
    international code when the country is known and not 'IN'. A null country
    counts as domestic.
    """
    first = lob_pass1(lob_name)
    if country_code is None:
        return first
    t = F.lower(lob_name)
    foreign = country_code.isNotNull() & (country_code != "IN")
    return (F.when(t == "hol", F.when(foreign, F.lit("ihld")).otherwise(F.lit("dhld")))
            .when(t == "hotels", F.when(foreign, F.lit("ih")).otherwise(F.lit("dh")))
            .when(t == "flights", F.when(foreign, F.lit("if")).otherwise(F.lit("df")))
            .otherwise(first))
