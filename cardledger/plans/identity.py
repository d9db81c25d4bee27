"""Entity resolution for households and for people enrolled under multiple SSNs."""

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardledger.operators.graph import (
    connected_components,
    build_edges_from_shared_keys,
)
from cardledger.operators.joins import lookup_join
from cardledger.operators.lineage import materialize
from cardledger.plans.curate import get_latest_records

# Placeholder that clerks enter when a customer has no email address.
PLACEHOLDER_EMAIL = "none@example.com"

# Each rule is (exact fields, fuzzy field). Two records match if, for any rule, the exact fields are
# equal, the fuzzy field differs by at most one typo, and the middle names agree. Relatives share
# surnames, addresses, phones, emails and cards, so those only yield candidates; forenames decide.
MATCH_RULES = {
    "phone_and_home": (("phone", "home"), "given_name"),
    "phone_and_surname": (("phone", "surname"), "given_name"),
    "phone_and_email": (("phone", "email"), "given_name"),
    "phone_and_given_name": (("phone", "given_name"), "surname"),
    "middle_name_and_home": (("middle_name", "surname", "home"), "given_name"),
    "email_and_home": (("email", "given_name", "home"), "surname"),
    "name_and_home": (("given_name", "surname", "home"), "phone"),
}

# Surname prefixes that do not identify a family on their own.
SURNAME_PARTICLES = "al da de del der di du el la le o van von".split()

_PERSON_KEY = ["block", "slip", "initial", "middle_name"]


def _normalise_email() -> Column:
    return F.nullif(F.lower("cust_email"), F.lit(PLACEHOLDER_EMAIL))


def _build_link_key(key_type: str, *parts: Column) -> Column:
    """Build a collision-free composite key, or null if any part is null or empty."""
    is_complete = reduce(and_, (part != "" for part in parts))
    length_prefixed = (
        F.concat(F.length(part).cast("string"), F.lit(":"), part) for part in parts
    )
    return F.when(is_complete, F.concat(F.lit(f"{key_type} "), *length_prefixed))


def resolve_households(records: DataFrame) -> DataFrame:
    """Group SSNs into households, linked transitively by shared addresses, cards or emails.

    All record versions are considered. ``household_id`` is the lowest SSN in the household.
    """
    keys = F.array(
        _build_link_key(
            "address", F.col("apt_no"), F.col("street_name"), F.col("cust_zip")
        ),
        _build_link_key("card", F.col("credit_card_no")),
        _build_link_key("email", _normalise_email()),
    )
    ssn_keys = records.select("ssn", F.explode(keys).alias("key")).filter(
        F.isnotnull("key")
    )
    components = connected_components(
        build_edges_from_shared_keys(ssn_keys, "ssn", ["key"])
    )
    all_ssns = records.select("ssn").distinct()
    return all_ssns.join(components, F.col("ssn") == F.col("node"), "left").select(
        "ssn",
        F.coalesce("component", "ssn").alias("household_id"),
        F.coalesce("size", F.lit(1)).alias("n_members"),
    )


def _tokenise_names(*names: str) -> Column:
    return F.regexp_extract_all(F.lower(F.concat_ws(" ", *names)), F.lit(r"\p{L}+"), 0)


def _drop_accented_letters(text: Column) -> Column:
    """Strip non-ASCII characters, which are entered inconsistently, unless nothing would remain."""
    return F.coalesce(
        F.nullif(F.trim(F.regexp_replace(text, r"[^\p{ASCII}]", "")), F.lit("")), text
    )


def _extract_match_fields(records: DataFrame) -> DataFrame:
    """Extract the fields used by ``MATCH_RULES``, with one row per part of a compound surname.

    All forenames after the first form the middle name, regardless of their source column.
    """
    forenames = _tokenise_names("first_name", "middle_name")
    middle = _drop_accented_letters(
        F.array_join(F.slice(forenames, 2, F.size(forenames)), " ")
    )
    phone = F.regexp_extract(F.col("cust_phone").cast("string"), r"\d{7}\z", 0)
    street = F.trim(F.lower("street_name"))
    surname_tokens = _tokenise_names("last_name")
    core_tokens = F.array_except(surname_tokens, F.lit(SURNAME_PARTICLES))
    surnames = F.when(F.size(core_tokens) > 0, core_tokens).otherwise(surname_tokens)
    return records.select(
        "ssn",
        F.get(forenames, 0).alias("given_name"),
        F.when(F.length(middle) > 1, middle).alias("middle_name"),
        F.nullif(F.left(middle, F.lit(1)), F.lit("")).alias("initial"),
        F.explode_outer(surnames).alias("surname"),
        F.when(~phone.rlike(r"\A(\d)\1*\z"), phone).alias("phone"),
        _build_link_key("home", street, F.trim("cust_zip")).alias("home"),
        _normalise_email().alias("email"),
    )


def _generate_typo_variants(
    text: Column, is_given_name: Column, initial: Column
) -> Column:
    """Generate typo variants for fuzzy matching, as ``(slip, confirms)`` structs.

    Two strings are within one typo if they share a variant (``slip``) and at least one of them has
    ``confirms`` set for it. A typo is a deletion, insertion, substitution or adjacent transposition.

    Relatives often have similar names (Maria/Mario, Daniel/Daniela, Dana/Dara). For given names,
    the last letter may therefore only be transposed, and a substitution is allowed only if both
    records have a middle name.
    """

    def build_variant(variant: Column, confirms: bool = True) -> Column:
        return F.struct(variant.alias("slip"), F.lit(confirms).alias("confirms"))

    def variants_at(pos: Column) -> Column:
        char = F.substr(text, pos, F.lit(1))
        next_char = F.substr(text, pos + 1, F.lit(1))
        sorted_pair = F.concat(
            F.lit("<"), F.least(char, next_char), F.greatest(char, next_char)
        )
        is_editable = ~is_given_name | (pos < F.length(text))
        required_initial = F.when(is_given_name, initial).otherwise("")
        substitution = F.concat(
            F.overlay(text, F.lit("?"), pos), F.lit("/"), required_initial
        )
        return F.array(
            build_variant(
                F.when(is_editable, F.overlay(text, F.lit(""), pos, 1)), confirms=False
            ),
            build_variant(F.when(is_editable, substitution)),
            build_variant(F.overlay(text, sorted_pair, pos, 2)),
        )

    positions = F.sequence(F.lit(1), F.length(text))
    return F.array_append(
        F.flatten(F.transform(positions, variants_at)), build_variant(text)
    )


def _filter_shared_keys(
    df: DataFrame, keys: list[str], *extra_aggs: Column
) -> DataFrame:
    """Keep rows whose ``keys`` are shared by multiple SSNs, adding ``extra_aggs`` per key."""
    groups = df.groupBy(*keys).agg(
        (F.min("ssn") < F.max("ssn")).alias("_shared"), *extra_aggs
    )
    return lookup_join(df, groups.filter("_shared").drop("_shared"), keys)


def _impute_missing_field(df: DataFrame, keys: list[str], field: str) -> DataFrame:
    """Keep rows with confirmed, shared keys, imputing a null ``field`` if the others agree."""
    consensus = F.when(F.min(field) == F.max(field), F.min(field)).alias("agreed")
    shared = _filter_shared_keys(
        df, keys, consensus, F.max("confirms").alias("is_confirmed")
    )
    imputed = shared.withColumn(field, F.coalesce(field, "agreed", F.lit("")))
    return materialize(imputed.filter("is_confirmed").select(*df.columns))


def _build_match_keys(records: DataFrame) -> DataFrame:
    """Build ``_PERSON_KEY`` values per ``ssn`` and ``rule``. SSNs sharing a confirmed key match."""
    rule_structs = (
        F.struct(
            F.lit(rule).alias("rule"),
            _build_link_key(rule, *map(F.col, exact_fields)).alias("block"),
            F.col(fuzzy_field).alias("text"),
            F.lit(fuzzy_field == "given_name").alias("is_given_name"),
        )
        for rule, (exact_fields, fuzzy_field) in MATCH_RULES.items()
    )
    blocks = (
        _extract_match_fields(records)
        .distinct()
        .select("ssn", "initial", "middle_name", F.inline(F.array(*rule_structs)))
        .filter(F.isnotnull("block") & (F.col("text") != ""))
    )
    text = F.col("text")
    variants = (
        materialize(_filter_shared_keys(blocks, ["block"]).distinct())
        .withColumn(
            "text",
            F.explode(F.array_distinct(F.array(text, _drop_accented_letters(text)))),
        )
        .select(
            "*",
            F.inline(
                _generate_typo_variants(text, F.col("is_given_name"), F.col("initial"))
            ),
        )
        .filter(F.isnotnull("slip"))
        .select("ssn", "rule", "confirms", *_PERSON_KEY)
    )
    with_initials = _impute_missing_field(variants, _PERSON_KEY[:2], "initial")
    return _impute_missing_field(with_initials, _PERSON_KEY[:3], "middle_name")


def find_duplicate_people(records: DataFrame) -> DataFrame:
    """Find SSNs that likely belong to the same person, according to ``MATCH_RULES``.

    ``person_id`` is the person's lowest SSN, and ``matched_on`` lists the matching rules. Records
    are grouped by blocking keys rather than compared pairwise, so a placeholder phone number
    shared by millions of rows costs no more than any other rows.
    """
    shared = _filter_shared_keys(
        _build_match_keys(records), _PERSON_KEY, F.max("confirms").alias("holds")
    )
    keys = materialize(shared.filter("holds"))
    people = connected_components(
        build_edges_from_shared_keys(keys, "ssn", _PERSON_KEY)
    ).select(
        F.col("node").alias("ssn"),
        F.col("component").alias("person_id"),
        F.col("size").alias("n_ssns"),
    )
    rules = F.array_join(F.sort_array(F.collect_set("rule")), ",").alias("matched_on")
    matched_rules = keys.groupBy("ssn").agg(rules)
    names = get_latest_records(records).select(
        "ssn", "first_name", "middle_name", "last_name"
    )
    return people.join(matched_rules, "ssn").join(names, "ssn")
