"""Brute-force reference implementations of the environment variable and settings file jobs."""

import re
from collections import defaultdict
from itertools import groupby

from tests.brute_force.reading import (
    ABSENT,
    MALFORMED,
    FieldSpec,
    format_errors,
    lower,
    parse,
    parse_field,
)
from tests.brute_force.tables import group_by_key

_FIELD_ALIASES = {
    "auth_key": ["auth_key"],
    "api_key": ["my_api_key"],
    "url": ["env1", "env2"],
}
_REFERENCE_PATTERN = re.compile(r"\$\{([A-Za-z_][A-Za-z0-9_]*)\}")


def _parse_assignment(line):
    raw_name, separator, raw_value = line.partition("=")
    name_match = re.fullmatch(r" *(?:export +)?([A-Za-z_][A-Za-z0-9_]*) *", raw_name)
    if not (separator and name_match):
        return None, None
    quote = raw_value.lstrip(" ")[:1]
    if quote not in ("'", '"'):
        return lower(name_match[1]), raw_value.split(" #")[0].strip(" ")
    _, value, *trailing_parts = raw_value.split(quote)
    return (lower(name_match[1]), value) if trailing_parts else (None, None)


def _parse_lines(text):
    for line_no, line in enumerate((text or "").split("\n"), 1):
        line = line.removesuffix("\r")
        if line.strip(" ") and not line.lstrip(" ").startswith("#"):
            yield line_no, *_parse_assignment(line)


def _get_deployment_logs(tables, table_name="env_vars"):
    sorted_rows = sorted(
        tables.rows(table_name), key=lambda row: (row.set_at, row.assignment_id)
    )
    return group_by_key(sorted_rows, lambda row: row.deployment_id)


def _get_current_variables(log):
    latest_values = {lower(row.var_name): row.var_value for row in log}
    return {name: value for name, value in latest_values.items() if value is not None}


def layers(tables):
    """Return ``(deployment_id, process_vars, file_vars)`` for each deployment."""
    process_layers = defaultdict(
        dict,
        {
            deployment_id: _get_current_variables(log)
            for deployment_id, log in _get_deployment_logs(tables).items()
        },
    )
    file_layers = defaultdict(dict)
    for row in tables.rows("env_files"):
        file_layers[row.deployment_id] = {
            name: value for _, name, value in _parse_lines(row.file_text) if name
        }
    return [
        (deployment_id, process_layers[deployment_id], file_layers[deployment_id])
        for deployment_id in {*process_layers, *file_layers}
    ]


def _resolve_fields(variables, keys, prefix=""):
    values = {"service_name": variables.get(prefix + "service_name", "default")}
    for name, aliases in keys.items():
        values[name] = next(
            (
                variables[prefix + alias]
                for alias in aliases
                if prefix + alias in variables
            ),
            None,
        )
    return values


def _validate_settings(values, additional_errors=()):
    errors = [(name, "missing") for name, value in values.items() if value is None]
    errors += additional_errors
    return format_errors(errors), *(
        None if errors else value for value in values.values()
    )


def settings_load(tables, prefix=""):
    for deployment_id, log in _get_deployment_logs(tables).items():
        yield deployment_id, *_validate_settings(
            _resolve_fields(_get_current_variables(log), _FIELD_ALIASES, prefix)
        )


def settings_load_typed(tables):
    schema = {
        "workers": FieldSpec("int", (("gt", lambda workers: workers > 0),)),
        "timeout_seconds": FieldSpec("double", default=30.0),
        "debug": FieldSpec("bool", default=False),
        "allowed_hosts": FieldSpec(["text"]),
        "ports": FieldSpec(["int"], default=[]),
    }
    for deployment_id, log in _get_deployment_logs(tables, "runtime_vars").items():
        values, errors = [], []
        for name, spec in schema.items():
            value = _get_current_variables(log).get(name, ABSENT)
            if isinstance(spec.shape, list) and value is not ABSENT:
                value = parse(value)
            if value is MALFORMED:
                errors.append((name, "json"))
            else:
                values.append(parse_field(value, spec, (name,), errors))
        yield deployment_id, format_errors(errors), *(
            [None] * len(schema) if errors else values
        )


def _get_readable_secrets(tables):
    rows = [row for row in tables.rows("secret_files") if row.file_text is not None]
    return sorted(rows, key=lambda row: row.file_id)


def settings_load_with_secrets(tables):
    vars_by_deployment = {row.deployment_id: {} for row in tables.rows("secret_files")}
    for row in _get_readable_secrets(tables):
        vars_by_deployment[row.deployment_id][lower(row.file_name)] = (
            row.file_text.strip(" \t\r\n"),
            "secret",
        )
    for deployment_id, process_vars, file_vars in layers(tables):
        for source, variables in {"file": file_vars, "process": process_vars}.items():
            vars_by_deployment.setdefault(deployment_id, {}).update(
                {k: (v, source) for k, v in variables.items()}
            )
    for deployment_id, variables in vars_by_deployment.items():
        fields = {
            "service_name": variables.get("service_name", ("default", "default")),
            "auth_key": variables.get("my_auth_key", (None, "missing")),
            "api_key": variables.get("my_api_key", (None, "missing")),
        }
        values = {name: value for name, (value, _) in fields.items()}
        yield deployment_id, *_validate_settings(values), *(
            source for _, source in fields.values()
        )


def get_expected_folder_import(tables):
    """Yield the expected rows from importing env and secret files, one folder per deployment."""
    files = {}
    for row in tables.rows("env_files"):
        if row.file_text is not None:
            variables = {
                name: value for _, name, value in _parse_lines(row.file_text) if name
            }
            files[row.deployment_id, ".env"] = row.file_text, variables
    for row in _get_readable_secrets(tables):
        if re.fullmatch(
            r"[A-Za-z0-9._-]{1,100}", row.file_name
        ) and row.file_name.strip("."):
            variables = {lower(row.file_name): row.file_text.strip(" \t\r\n")}
            files[row.deployment_id, f"secrets/{row.file_name}"] = (
                row.file_text,
                variables,
            )
    for file_key, (text, variables) in files.items():
        entries = [
            {"var_name": name, "var_value": variables[name]}
            for name in sorted(variables)
        ]
        yield *file_key, len(text.encode()), entries


def settings_load_prefixed(tables):
    return settings_load(tables, "production_")


def settings_load_with_file(tables):
    field_aliases = {"auth_key": ["my_auth_key"], "api_key": ["my_api_key"]}
    for deployment_id, process_vars, file_vars in layers(tables):
        yield deployment_id, *_validate_settings(
            _resolve_fields(file_vars | process_vars, field_aliases)
        )


def settings_credentials_load(tables):
    for deployment_id, process_vars, file_vars in layers(tables):
        merged_vars = file_vars | process_vars
        is_complete = "my_auth_key" in merged_vars and "my_api_key" in merged_vars
        for name, output_alias in (("auth_key", "auth_key"), ("api_key", "my_api_key")):
            key = f"my_{name}"
            source = (
                "process"
                if key in process_vars
                else "file" if key in file_vars else "missing"
            )
            yield deployment_id, name, output_alias, source, merged_vars.get(
                key
            ), is_complete


def settings_extra_policies(tables):
    for deployment_id, process_vars, file_vars in layers(tables):
        values = _resolve_fields(
            file_vars | process_vars,
            {"auth_key": ["auth_key"], "api_key": ["my_api_key"]},
        )
        extra_keys = sorted(
            file_vars.keys() - {"service_name", "auth_key", "my_api_key"}
        )
        extras_text = (
            None
            if None in values.values()
            else "\n".join(f"{n}={file_vars[n]}" for n in extra_keys)
        )
        yield deployment_id, "ignore", *_validate_settings(values), None
        yield deployment_id, "forbid", *_validate_settings(
            values, [(name, "extra_key") for name in extra_keys]
        ), None
        yield deployment_id, "allow", *_validate_settings(values), extras_text


def env_file_lines(tables):
    for row in tables.rows("env_files"):
        lines = list(_parse_lines(row.file_text))
        last_line_by_name = {name: line_no for line_no, name, _ in lines}
        for line_no, name, value in lines:
            status = "effective" if last_line_by_name[name] == line_no else "overridden"
            yield row.deployment_id, line_no, status if name else "junk", name, value


def settings_layer_merge(tables):
    for deployment_id, process_vars, file_vars in layers(tables):
        for name, value in (file_vars | process_vars).items():
            overridden_value = (
                file_vars.get(name) if file_vars.get(name) != value else None
            )
            yield deployment_id, name, value, (
                "process" if name in process_vars else "file"
            ), overridden_value


def expand_references(variables):
    """Yield ``(name, status, expanded_value, depth)`` for each variable containing a reference."""
    references = {
        n: [lower(ref) for ref in _REFERENCE_PATTERN.findall(value)]
        for n, value in variables.items()
    }
    expansions = {
        ref: (None, None)
        for refs in references.values()
        for ref in refs
        if ref not in variables
    }
    while ready := [
        n
        for n in variables
        if n not in expansions and all(ref in expansions for ref in references[n])
    ]:
        for name in ready:
            expansions[name] = None, None
            if all(expansions[ref][0] is not None for ref in references[name]):
                text = _REFERENCE_PATTERN.sub(
                    lambda match: expansions[lower(match[1])][0], variables[name]
                )
                expansions[name] = text, max(
                    (expansions[ref][1] + 1 for ref in references[name]), default=0
                )
    for name in variables:
        if name not in expansions:
            yield name, "circular", None, None
        elif references[name]:
            yield name, (
                "undefined" if expansions[name][0] is None else "resolved"
            ), *expansions[name]


def settings_reference_expansion(tables):
    for deployment_id, process_vars, file_vars in layers(tables):
        yield from (
            (deployment_id, *row) for row in expand_references(file_vars | process_vars)
        )


def settings_invalid_periods(tables):
    for deployment_id, log in _get_deployment_logs(tables).items():
        states = []
        for timestamp in sorted({row.set_at for row in log}):
            values = _resolve_fields(
                _get_current_variables(row for row in log if row.set_at <= timestamp),
                _FIELD_ALIASES,
            )
            states.append(
                (timestamp, ",".join(sorted(n for n in values if values[n] is None)))
            )
        transitions = [
            next(group) for _, group in groupby(states, lambda state: state[1])
        ]
        for (start, missing_fields), (end, _) in zip(
            transitions, [*transitions[1:], (None, None)], strict=True
        ):
            if missing_fields:
                yield deployment_id, start, end, missing_fields


def stream_settings_state(tables):
    tracked_keys = {"service_name", "auth_key", "my_api_key", "env1", "env2"}
    for deployment_id, log in _get_deployment_logs(tables).items():
        values = _resolve_fields(_get_current_variables(log), _FIELD_ALIASES).values()
        updated_at = max(
            (row.set_at for row in log if lower(row.var_name) in tracked_keys),
            default=None,
        )
        yield deployment_id, *values, None not in values, updated_at
