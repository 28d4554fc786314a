"""Entity resolution for employer names."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    explode,
    least,
    length,
    regexp_replace,
)

from sitewarden.functions.addresses import site_key
from sitewarden.functions.common import most_frequent
from sitewarden.functions.names import core_name_key, legal_name, trade_name
from sitewarden.functions.text import name_key
from sitewarden.operators.columns import with_computed_columns
from sitewarden.operators.components import connected_components
from sitewarden.operators.joins import lookup_join
from sitewarden.operators.similarity import edit_distance_join
from sitewarden.plans.inspections import current_inspections
from sitewarden.plans.locations import SITE_COLUMNS
from sitewarden.workspace import materialize

# Scale the allowed edit distance by length: in a short name, one edit is a new name, not a typo.
LETTERS_PER_EDIT = 6


def resolve_employer_names(inspections: DataFrame) -> DataFrame:
    """Map each distinct ``estab_name`` to a canonical employer.

    Two spellings match if they differ only in case, accents, punctuation, legal form or an added
    trade name. Fuzzy matches (a typo or the trade name alone) also require a shared mailing
    address or work site, because many different firms have nearly the same name. Matches are
    transitive.

    ``employer_id`` is the employer's lowest inspection number, ``employer_name`` is its most
    frequent spelling, and ``inspections`` is the inspection count for this row's spelling.
    """
    current = current_inspections(
        inspections, "estab_name", "mail_address", *SITE_COLUMNS
    )
    named = current.dropna(subset="estab_name")
    address_keys = array(name_key("mail_address"), site_key()).alias("places")
    occurrences = materialize(named.select("activity_nr", "estab_name", address_keys))
    spellings = materialize(_spellings(occurrences))
    components = connected_components(_fuzzy_match_by_address(occurrences, spellings))
    spellings = materialize(
        lookup_join(spellings, components.toDF("core", "component"), "core")
        .withColumn("business", coalesce("component", "core"))
        .select("estab_name", "inspections", "first_nr", "business")
    )
    employers = spellings.groupBy("business").agg(
        F.min("first_nr").alias("employer_id"),
        most_frequent("estab_name", "inspections").alias("employer_name"),
        count("*").alias("spellings"),
    )
    return lookup_join(spellings, employers, "business").select(
        "estab_name", "employer_id", "employer_name", "spellings", "inspections"
    )


def _spellings(occurrences: DataFrame) -> DataFrame:
    """Return each distinct name with its usage statistics, ``core`` key and ``aliases``."""
    name_stats = occurrences.groupBy("estab_name").agg(
        count("*").alias("inspections"), F.min("activity_nr").alias("first_nr")
    )
    with_legal = with_computed_columns(name_stats, legal=legal_name("estab_name"))
    keyed = with_computed_columns(
        with_legal, core=coalesce(core_name_key(col("legal")), "estab_name")
    )
    aliases = array("core", name_key("legal"), core_name_key(trade_name("estab_name")))
    return keyed.withColumn("aliases", array_distinct(array_compact(aliases))).drop(
        "legal"
    )


def _fuzzy_match_by_address(occurrences: DataFrame, spellings: DataFrame) -> DataFrame:
    """Return pairs of core names with similar aliases, blocking on address and alias digits."""
    addresses = (
        occurrences.select("estab_name", explode("places").alias("place"))
        .dropna()
        .distinct()
    )
    aliases = materialize(
        lookup_join(addresses, spellings, "estab_name", "inner")
        .select("place", explode("aliases").alias("alias"), "core")
        .distinct()
        .withColumn("digits", regexp_replace("alias", r"\D+", ""))
    )
    pairs = edit_distance_join(
        aliases,
        aliases.toDF("place", "other_alias", "other_core", "digits"),
        texts=("alias", "other_alias"),
        block=["place", "digits"],
        max_distance=2,
        only_if=col("core") < col("other_core"),
    )
    min_length = least(length("alias"), length("other_alias"))
    is_match = col("edit_distance") * LETTERS_PER_EDIT <= min_length
    return pairs.filter(is_match).select("core", "other_core")
