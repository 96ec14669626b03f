"""Brute-force reference implementations of the user and person payload jobs."""

import re
import unicodedata

from tests.brute_force.reading import ABSENT, FieldSpec, ValidationResult, kind, read
from tests.brute_force.tables import OWNER, PROFILE, TEXT, group_by_key
from tests.compare import AnyValueMatcher, JsonMatcher

PERSON = {"name": TEXT, "birth_year": FieldSpec("int")}


def _get_user_records(tables):
    return tables.feed("user_payloads")


def _get_person_records(tables):
    return tables.feed("person_payloads")


def _group_valid_profiles(tables):
    return group_by_key(
        (u for u in _get_user_records(tables) if u.reading.valid),
        lambda u: u.reading.partial["id"],
    )


def _calculate_age(birth_year):
    return 2024 - birth_year if 2024 - birth_year < 2**63 else None


def user_ingest(tables):
    for u in _get_user_records(tables):
        result = read(
            u.document,
            {"id": FieldSpec("int"), "name": FieldSpec("text", default="Jane Doe")},
        )
        details = None, None
        if result.valid:
            details = "id,name" if "name" in u.document else "id", JsonMatcher(
                result.partial, True
            )
        yield u.id, result.errors, *result.values("id", "name"), *details


def user_type_guard(tables):
    for u in _get_user_records(tables):
        if not isinstance(u.document, dict):
            yield u.id, "$", "object", kind(u.document)
        elif kind(u.document.get("id", ABSENT)) != "integer":
            yield u.id, "id", "integer", kind(u.document.get("id", ABSENT))
        elif kind(u.document.get("name", "")) != "string":
            yield u.id, "name", "string", kind(u.document["name"])


def login_strict_and_lax(tables):
    for u in _get_user_records(tables):
        for mode in ("lax", "strict"):
            result = read(
                u.document, {"id": FieldSpec("int"), "username": TEXT}, mode == "strict"
            )
            yield u.id, mode, result.valid, result.errors, *result.values(
                "id", "username"
            )


def user_default_fill(tables):
    for u in _get_user_records(tables):
        schema = {
            "id": FieldSpec("id", default=None),
            "name": FieldSpec("text", default="John Doe"),
        }
        result = read(u.document, schema)
        supplied_id, name = result.values("id", "name")
        is_generated = supplied_id is None if result.valid else None
        yield u.id, result.errors, is_generated, supplied_id, (
            AnyValueMatcher("[0-9a-f]{32}") if is_generated else supplied_id
        ), name


def user_alias_exchange(tables):
    for u in _get_user_records(tables):
        result = read(u.document, {"username": TEXT})
        (name,) = result.values("username")
        dumps = [
            JsonMatcher({key: name}) if result.valid else None
            for key in ("username", "name")
        ]
        yield u.id, result.errors.replace("username", "name"), name, *dumps


def profile_ingest(tables):
    for u in _get_user_records(tables):
        yield u.id, u.reading.valid, u.reading.errors, *u.reading.values(*PROFILE)


def profile_patch_merge(tables):
    field_names = list(PROFILE)[1:]
    for user_id, patches in _group_valid_profiles(tables).items():
        updates = {
            n: p.reading.partial[n]
            for p in patches
            for n in field_names
            if n in p.document
        }
        values = [updates.get(name, PROFILE[name].default) for name in field_names]
        yield user_id, *values, ",".join(sorted(updates)), len(patches), patches[
            -1
        ].received_at


def field_presence(tables):
    object_records = (
        u for u in _get_user_records(tables) if isinstance(u.document, dict)
    )
    for producer_id, records in group_by_key(
        object_records, lambda u: u.producer_id
    ).items():
        for name in PROFILE:
            records_without_field = [u for u in records if name not in u.document]
            null_count = sum(u.document.get(name, ABSENT) is None for u in records)
            non_null_count = len(records) - len(records_without_field) - null_count
            yield producer_id, name, len(
                records_without_field
            ), null_count, non_null_count, sum(
                u.reading.valid for u in records_without_field
            )


def compute_cascade_removals(graph):
    """Iteratively remove nodes that reference a missing or previously removed node.

    Return a mapping from each removed ID to its removal iteration and the smallest
    referenced ID that caused the removal.
    """
    removed, iteration = {}, 0
    while True:
        iteration += 1
        dangling_refs = {
            node: [
                target for target in targets if target not in graph or target in removed
            ]
            for node, targets in graph.items()
            if node not in removed
        }
        if not any(dangling_refs.values()):
            return removed
        removed |= {
            node: (iteration, min(refs)) for node, refs in dangling_refs.items() if refs
        }


def friend_reference_cascade(tables):
    graph = {
        user_id: set(profiles[-1].reading.partial["friends"]) - {0}
        for user_id, profiles in _group_valid_profiles(tables).items()
    }
    removed = compute_cascade_removals(graph)
    return [
        (user_id, user_id not in removed, *removed.get(user_id, (None, None)))
        for user_id in graph
    ]


def owner_name_normalize(tables):
    for p in _get_person_records(tables):
        result = read(
            p.document,
            OWNER | {"name": FieldSpec("text", (("rule", lambda n: " " in n),))},
        )
        name, email = result.values("name", "email")
        yield p.id, result.errors, name and name.title(), email


def owner_sensitive_screen(tables):
    for p in _get_person_records(tables):
        result = p.reading
        failed_stage = None
        forbidden_key = None
        if not isinstance(p.document, dict):
            failed_stage = "parse"
        elif sensitive_keys := [
            key for key in ("password", "card_number") if key in p.document
        ]:
            result = ValidationResult(None, [("$", "forbidden_key")])
            failed_stage = "before"
            forbidden_key = sensitive_keys[0]
        elif not result.valid:
            failed_stage = "fields"
        elif " " not in result.partial["name"]:
            result = ValidationResult(None, [("$", "rule")])
            failed_stage = "after"
        yield p.id, failed_stage, result.errors, forbidden_key, *result.values(
            "name", "email"
        )


def person_age_export(tables):
    for p in _get_person_records(tables):
        result = read(p.document, PERSON)
        if result.valid:
            person = result.partial | {
                "age": _calculate_age(result.partial["birth_year"])
            }
            yield p.id, *person.values(), JsonMatcher(person, True)


def person_adult_gate(tables):
    adult_schema = PERSON | {
        "birth_year": FieldSpec("int", (("rule", lambda year: 2024 - year >= 18),))
    }
    for p in _get_person_records(tables):
        result = read(p.document, adult_schema)
        name, birth_year = result.values("name", "birth_year")
        details = (
            (_calculate_age(birth_year), JsonMatcher(result.partial))
            if result.valid
            else (None, None)
        )
        yield p.id, result.errors, name, birth_year, *details


def custom_name_rule(tables):
    candidates = [(p, "name", p.document) for p in _get_person_records(tables)]
    for s in tables.feed("staff_payloads"):
        if isinstance(s.document, list):
            candidates += [
                (s, f"{index}.name", item) for index, item in enumerate(s.document)
            ]
    for record, path, person in candidates:
        if isinstance(person, dict) and isinstance(person.get("name"), str):
            tokens = re.split("[ \t\n]+", unicodedata.normalize("NFKC", person["name"]))
            words = [token for token in tokens if token]
            result = (
                (" ".join(words), None) if len(words) > 1 else (None, "needs two words")
            )
            yield record.feed, record.id, path, *result


def fail_fast_publish(tables):
    total_count = len(_get_person_records(tables))
    valid_count = sum(p.reading.valid for p in _get_person_records(tables))
    failure_details = (
        (AnyValueMatcher(), AnyValueMatcher())
        if valid_count < total_count
        else (None, None)
    )
    yield "screened", valid_count, False, valid_count, None, None
    yield "raw", total_count, valid_count < total_count, valid_count, *failure_details
