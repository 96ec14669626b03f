"""Readers that build the value and error expressions for each node of a contract.

Most intermediate results are used more than once. For example, a converted age is compared with two
bounds and is also the output. In a single expression, each use would parse the payload again, so a
reader works in *steps*. Each step adds named results to a :class:`~rowgate.plans.state.State` and
becomes one projection. A record merges the corresponding steps of its fields, and a list runs its
item's steps inside ``transform``. The number of projections therefore grows with the nesting depth
of a contract, not its number of fields.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial
from itertools import zip_longest

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    concat,
    flatten,
    forall,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    transform,
    when,
)
from pyspark.sql.types import DataType

from rowgate.contracts import problems
from rowgate.contracts.rules import Check, PythonRule, Rewrite
from rowgate.contracts.scalars import Scalar, Text
from rowgate.contracts.types import (
    EXTRAS,
    REQUIRED,
    Computed,
    Field,
    Json,
    ListOf,
    Record,
    Type,
)
from rowgate.functions import documents
from rowgate.functions.columns import all_of, any_of, let, literal, struct_of
from rowgate.plans import inputs
from rowgate.plans.findings import (
    Path,
    make_finding,
    first_refusal,
    if_any,
    joined,
    format_path,
    apply_rewrites,
)
from rowgate.plans.members import member_resolver_for
from rowgate.plans.python_rules import PythonCall
from rowgate.plans.state import Changes, State, Step, apply_item_changes, prefix_changes

_SIZE_CODES = ("min_items", "max_items")


@dataclass(frozen=True)
class Slot:
    """How to handle a missing or null value: the error to report for each, or None if allowed."""

    if_absent: str | None
    if_null: str | None
    default: Column | None = None

    @classmethod
    def of_field(cls, field: Field) -> "Slot":
        """Build the slot for a record field from its default and nullability."""
        default = None
        if field.default_factory is not None:
            default = field.default_factory().cast(field.type.data_type)
        elif field.default is not REQUIRED and field.default is not None:
            default = literal(field.default, field.type.data_type)
        if_absent = problems.MISSING if field.is_required else None
        return cls(if_absent, None if field.nullable else problems.NULL, default)

    def vacancy(self, kind: Column) -> Column:
        """Start a ``when`` chain of errors with the branches for missing and null values."""
        return when(isnull(kind), self.if_absent).when(kind == "null", self.if_null)

    def excuses(self, kind: Column) -> list[Column]:
        """Return the conditions under which a missing or null value is allowed."""
        conditions = [] if self.if_absent else [isnull(kind)]
        return conditions if self.if_null else [*conditions, kind.eqNullSafe("null")]

    def fill(self, kind: Column, value: Column) -> Column:
        """Return the value, or the default if the input was missing."""
        if self.default is None:
            return value
        return when(isnull(kind), self.default).otherwise(value)


class Reader(ABC):
    """Reads one value by running :meth:`start`, then ``steps``, then ``python_calls``.

    The other methods only build expressions over the resulting state.
    """

    steps: list[Step]
    python_calls: list[PythonCall]

    @abstractmethod
    def start(self, raw: Column) -> Changes:
        """Return the initial state. Its ``kind`` is SQL null if the value is missing."""

    @abstractmethod
    def value(self, state: State) -> Column:
        """Return the typed value. Invalid scalars are null."""

    @abstractmethod
    def is_clean(self, state: State) -> Column:
        """Return a non-null validity flag. Valid rows skip the more expensive :meth:`findings`."""

    @abstractmethod
    def findings(self, state: State, path: Path) -> Column:
        """Return the array of validation errors."""

    @abstractmethod
    def conversions(self, state: State, path: Path) -> Column:
        """Return a ``(path, kind, is_converted)`` array, with nulls where no coercion is needed."""


def reader_for(
    type_: Type, input_type: DataType, slot: Slot, strict: bool | Column
) -> Reader:
    """Create the reader for a contract type and a Spark input type."""
    if any(isinstance(rule, PythonRule) for rule in type_.rules):
        return PythonReader(type_, input_type, slot, strict)
    match type_:
        case Scalar():
            return ScalarReader(type_, input_type, slot, strict)
        case ListOf():
            return ListReader(type_, input_type, slot, strict)
        case Record():
            return RecordReader(type_, input_type, slot, strict)
        case Json():
            return JsonReader(type_, input_type, slot, strict)
    raise TypeError(f"not a contract type: {type_!r}")


class ScalarReader(Reader):
    """Splits the input into kind and text, converts it, and applies the rules.

    Only expensive operations get their own step. Text and columns of the declared type need no
    conversion, and the reason for a failed conversion is computed only for rejected rows.
    """

    def __init__(
        self, scalar: Scalar, input_type: DataType, slot: Slot, strict: bool | Column
    ):
        self.scalar = scalar
        self.input_type = input_type
        self.slot = slot
        self.strict = strict
        self.is_json = input_type == inputs.VARIANT
        self.is_typed = scalar.holds(input_type)
        self.is_sent_text = type(scalar) is Text and not self.is_typed
        self.has_checks = any(isinstance(rule, Check) for rule in scalar.rules)
        self.steps, self.python_calls = [], []
        if not (self.is_typed or self.is_sent_text):
            self.steps.append(self._convert)
        if self.has_checks:
            self.steps.append(self._check)

    def start(self, raw: Column) -> Changes:
        if self.is_json:
            return {
                "kind": documents.stored_kind(raw),
                "text": documents.stored_text(raw),
            }
        kind = inputs.kind_of(raw, self.input_type)
        if self.is_typed:
            return {"kind": kind, "value": raw.cast(self.scalar.data_type)}
        return {"kind": kind, "text": inputs.text_of(raw, self.input_type)}

    def value(self, state: State) -> Column:
        value = apply_rewrites(self.scalar.rules, self._converted(state))
        return self.slot.fill(state["kind"], when(self._has_passed(state), value))

    def is_clean(self, state: State) -> Column:
        return any_of([self._has_passed(state), *self.slot.excuses(state["kind"])])

    def findings(self, state: State, path: Path) -> Column:
        error = self.slot.vacancy(state["kind"])
        if not self.is_typed:
            kind, text = self._kind(state), self._text(state)
            error = error.when(
                ~self._takes(kind), problems.wrong_type(self.scalar.expected)
            )
            if not self.is_sent_text:
                error = error.when(
                    isnull(state["value"]), self.scalar.failure(kind, text)
                )
        if self.has_checks:
            error = error.otherwise(state["refusal"])
        return array(when(~self.is_clean(state), make_finding(path, error)))

    def conversions(self, state: State, path: Path) -> Column:
        if self.is_typed or not self.scalar.lax_kinds:
            return array()
        kind = self._kind(state)
        entry = struct_of(
            path=format_path(path), kind=kind, is_converted=self._is_converted(state)
        )
        return array(when(~kind.isin("null", *self.scalar.strict_kinds), entry))

    def _kind(self, state: State) -> Column:
        return (
            documents.exact_kind(state["kind"], state["text"])
            if self.is_json
            else state["kind"]
        )

    def _text(self, state: State) -> Column:
        if self.is_json and "object" in self.scalar.strict_kinds:
            return documents.content(state["kind"], state["text"])
        return documents.exact_text(state["text"]) if self.is_json else state["text"]

    def _convert(self, state: State) -> Changes:
        kind, text = self._kind(state), self._text(state)
        return {"value": when(self._takes(kind), self.scalar.convert(kind, text))}

    def _is_converted(self, state: State) -> Column:
        if self.is_sent_text:
            return self._kind(state).eqNullSafe("string")
        return isnotnull(state["value"])

    def _converted(self, state: State) -> Column:
        return self._text(state) if self.is_sent_text else state["value"]

    def _check(self, state: State) -> Changes:
        violation = first_refusal(self.scalar.rules, self._converted(state))
        return {"refusal": when(self._is_converted(state), violation)}

    def _has_passed(self, state: State) -> Column:
        is_converted = self._is_converted(state)
        return (
            is_converted & isnull(state["refusal"]) if self.has_checks else is_converted
        )

    def _takes(self, kind: Column) -> Column:
        strict_kinds = self.scalar.strict_kinds
        lax_kinds = self.scalar.lax_kinds
        if self.strict is True or not lax_kinds:
            return kind.isin(*strict_kinds)
        if self.strict is False:
            return kind.isin(*strict_kinds, *lax_kinds)
        return kind.isin(*strict_kinds) | (kind.isin(*lax_kinds) & ~self.strict)


class _ContainerReader(Reader):
    """Base reader for containers, whose rules run on the typed children only if all are valid."""

    slot: Slot
    rules: Sequence[Check | Rewrite]
    computed: Sequence[Computed] = ()

    def value(self, state: State) -> Column:
        value = self._assembled(state)
        if self.computed or any(isinstance(rule, Rewrite) for rule in self.rules):
            is_valid = self._is_open(state) & self.is_clean(state)
            value = let(is_valid, partial(self._completed, value))
        return self.slot.fill(state["kind"], when(self._is_open(state), value))

    def is_clean(self, state: State) -> Column:
        children_valid = self._parts_are_clean(state)
        return (
            children_valid & isnull(self._refusal(state))
            if self.rules
            else children_valid
        )

    def findings(self, state: State, path: Path) -> Column:
        errors = self._part_findings(state, path)
        if not self.rules:
            return errors
        return joined([errors, let(self._refusal(state), partial(if_any, path))])

    @abstractmethod
    def _is_open(self, state: State) -> Column:
        """Return whether the input is a container whose children are read."""

    @abstractmethod
    def _assembled(self, state: State) -> Column:
        """Combine the typed children into one value."""

    @abstractmethod
    def _parts_are_clean(self, state: State) -> Column:
        """Return whether the container's structure and all its children are valid."""

    @abstractmethod
    def _part_findings(self, state: State, path: Path) -> Column:
        """Return the errors in the container's structure and in its children."""

    def _refusal(self, state: State) -> Column:
        violation = let(self._assembled(state), partial(first_refusal, self.rules))
        return when(self._is_open(state) & self._parts_are_clean(state), violation)

    def _completed(self, value: Column, is_valid: Column) -> Column:
        def with_rewrites(container: Column) -> Column:
            return when(is_valid, apply_rewrites(self.rules, container)).otherwise(
                container
            )

        def with_computed(field: Computed, container: Column) -> Column:
            return container.withField(
                field.name, when(is_valid, field.derive(container))
            )

        value = let(value, with_rewrites)
        for field in self.computed:
            value = let(value, partial(with_computed, field))
        return value


class ListReader(_ContainerReader):
    """Reads list items with higher-order functions, avoiding an explode and a shuffle."""

    def __init__(
        self, list_: ListOf, input_type: DataType, slot: Slot, strict: bool | Column
    ):
        self.input_type, self.slot = input_type, slot
        # Size checks do not depend on item values, so they are reported alongside item errors.
        self.size_rules = [
            r for r in list_.rules if isinstance(r, Check) and r.code in _SIZE_CODES
        ]
        self.rules = [rule for rule in list_.rules if rule not in self.size_rules]
        if_null = None if list_.nullable_items else problems.NULL
        item_type = inputs.list_type(input_type).elementType
        self.item = reader_for(list_.item, item_type, Slot(if_null, if_null), strict)
        self.steps = [partial(self._advance, step) for step in self.item.steps]
        self.python_calls = [call.in_items() for call in self.item.python_calls]

    def start(self, raw: Column) -> Changes:
        raw_items = inputs.as_list(raw, self.input_type)
        items = transform(raw_items, lambda item: struct_of(**self.item.start(item)))
        return {"kind": inputs.presence_of(raw, self.input_type), "items": items}

    def conversions(self, state: State, path: Path) -> Column:
        return self._of_items(self.item.conversions, state, path)

    @staticmethod
    def _advance(step: Step, state: State) -> Changes:
        items = transform(
            state["items"], lambda item: apply_item_changes(item, step(State(item)))
        )
        return {"items": items}

    @staticmethod
    def _of_items(
        item_fn: Callable[[State, Path], Column], state: State, path: Path
    ) -> Column:
        arrays = transform(
            state["items"], lambda item, i: item_fn(State(item), (*path, i))
        )
        return coalesce(flatten(arrays), array())

    def _is_open(self, state: State) -> Column:
        return isnotnull(state["items"])

    def _assembled(self, state: State) -> Column:
        return transform(state["items"], lambda item: self.item.value(State(item)))

    def _parts_are_clean(self, state: State) -> Column:
        items_valid = forall(
            state["items"], lambda item: self.item.is_clean(State(item))
        )
        return isnull(self._shape_problem(state)) & coalesce(items_valid, lit(True))

    def _part_findings(self, state: State, path: Path) -> Column:
        list_errors = if_any(path, self._shape_problem(state))
        return joined([list_errors, self._of_items(self.item.findings, state, path)])

    def _shape_problem(self, state: State) -> Column:
        return (
            self.slot.vacancy(state["kind"])
            .when(isnull(state["items"]), problems.wrong_type("a list"))
            .otherwise(first_refusal(self.size_rules, state["items"]))
        )


class RecordReader(_ContainerReader):
    """Extracts each field's input from an object and reads the fields in shared projections.

    State keys use the field's position, because field names can be arbitrary.
    """

    def __init__(
        self, record: Record, input_type: DataType, slot: Slot, strict: bool | Column
    ):
        self.record = record
        self.input_type = input_type
        self.slot = slot
        self.rules = record.rules
        self.computed = record.computed
        self.members = member_resolver_for(record, input_type)
        self.fields = {f"f{index}": field for index, field in enumerate(record.fields)}
        self.readers = {
            key: reader_for(
                f.type, self.members.value_type(f), Slot.of_field(f), strict
            )
            for key, f in self.fields.items()
        }
        self.steps = []
        if record.before:
            self.steps.append(self._screen)
        if record.ignore_case:
            self.steps.append(
                lambda state: {"members": self.members.indexed(state["members"])}
            )
        self.steps.append(self._pick)
        for field_steps in zip_longest(
            *(reader.steps for reader in self.readers.values())
        ):
            self.steps.append(partial(self._advance, field_steps))
        self.python_calls = [
            call.in_part(key)
            for key, child in self.readers.items()
            for call in child.python_calls
        ]

    def start(self, raw: Column) -> Changes:
        return {
            "kind": inputs.presence_of(raw, self.input_type),
            "members": self.members.open(raw),
        }

    def conversions(self, state: State, path: Path) -> Column:
        return joined(
            self.readers[key].conversions(state.part(key), (*path, field.name))
            for key, field in self.fields.items()
            if any(
                isinstance(node, Scalar) and node.lax_kinds
                for node in field.type.walk()
            )
        )

    def supplied(self, state: State) -> Column:
        """Return the sorted names of the fields whose key was present in the input."""
        names = [
            when(isnotnull(state.part(k)["kind"]), f.name)
            for k, f in self.fields.items()
        ]
        return sort_array(array_compact(array(*names).cast("array<string>")))

    def _screen(self, state: State) -> Changes:
        members = state["members"]
        rules = self.record.before
        violation = when(isnotnull(members), first_refusal(rules, members))
        is_valid = isnotnull(members) & isnull(violation)
        return {
            "refusal": violation,
            "members": when(is_valid, apply_rewrites(rules, members)),
        }

    def _pick(self, state: State) -> Changes:
        members = state["members"]
        object_error = when(isnull(members), problems.wrong_type("an object"))
        if self.record.before:
            object_error = coalesce(state["refusal"], object_error)
        error = self.slot.vacancy(state["kind"]).otherwise(object_error)
        changes = {"is_open": isnotnull(members), "problem": error, "members": None}
        if self.record.extra == "forbid":
            changes["unknown_keys"] = self.members.unknown_keys(members)
        if self.record.extra == "allow":
            changes[EXTRAS] = self.members.extras(members)
        for key, field in self.fields.items():
            changes |= prefix_changes(
                key, self.readers[key].start(self.members.find(members, field))
            )
            if self.record.ignore_case:
                changes |= prefix_changes(
                    key, {"is_ambiguous": self.members.is_ambiguous(members, field)}
                )
        return changes

    def _advance(self, steps: Sequence[Step | None], state: State) -> Changes:
        changes = {}
        for key, step in zip(self.fields, steps, strict=True):
            if step is not None:
                changes |= prefix_changes(key, step(state.part(key)))
        return changes

    def _is_open(self, state: State) -> Column:
        return state["is_open"]

    def _assembled(self, state: State) -> Column:
        values = {
            f.name: self.readers[key].value(state.part(key))
            for key, f in self.fields.items()
        }
        if self.record.extra == "allow":
            values[EXTRAS] = state[EXTRAS]
        return struct_of(**values)

    def _parts_are_clean(self, state: State) -> Column:
        conditions = [
            reader.is_clean(state.part(key)) for key, reader in self.readers.items()
        ]
        if self.record.ignore_case:
            conditions += [~state.part(key)["is_ambiguous"] for key in self.fields]
        if self.record.extra == "forbid":
            conditions.append(size(state["unknown_keys"]) == 0)
        return when(state["is_open"], all_of(conditions)).otherwise(
            isnull(state["problem"])
        )

    def _part_findings(self, state: State, path: Path) -> Column:
        errors = []
        for key, field in self.fields.items():
            field_errors = self.readers[key].findings(
                state.part(key), (*path, field.name)
            )
            if self.record.ignore_case:
                ambiguous = array(
                    make_finding((*path, field.name), lit(problems.AMBIGUOUS_KEY))
                )
                field_errors = when(
                    state.part(key)["is_ambiguous"], ambiguous
                ).otherwise(field_errors)
            errors.append(field_errors)
        if self.record.extra == "forbid":
            extra = lit(problems.EXTRA_KEY)
            errors.append(
                transform(
                    state["unknown_keys"], lambda k: make_finding((*path, k), extra)
                )
            )
        object_errors = if_any(path, state["problem"])
        return when(state["is_open"], joined(errors)).otherwise(object_errors)


class JsonReader(Reader):
    """Parses a JSON string and reads the resulting document."""

    def __init__(
        self, json: Json, input_type: DataType, slot: Slot, strict: bool | Column
    ):
        self.input_type, self.slot = input_type, slot
        inner_slot = replace(slot, if_absent=problems.MALFORMED_JSON, default=None)
        self.content = reader_for(json.content, inputs.VARIANT, inner_slot, strict)
        self.steps = [
            self._enter,
            *(partial(self._advance, step) for step in self.content.steps),
        ]
        self.python_calls = [call.in_part("in") for call in self.content.python_calls]

    def start(self, raw: Column) -> Changes:
        kind = inputs.kind_of(raw, self.input_type)
        document = documents.parse(inputs.text_of(raw, self.input_type))
        return {"kind": kind, "document": when(kind == "string", document)}

    def value(self, state: State) -> Column:
        return self.slot.fill(state["kind"], self.content.value(state.part("in")))

    def is_clean(self, state: State) -> Column:
        is_valid = self.content.is_clean(state.part("in"))
        return when(state["kind"] == "string", is_valid).otherwise(
            isnull(self._problem(state))
        )

    def findings(self, state: State, path: Path) -> Column:
        content_errors = self.content.findings(state.part("in"), path)
        input_errors = if_any(path, self._problem(state))
        return when(state["kind"] == "string", content_errors).otherwise(input_errors)

    def conversions(self, state: State, path: Path) -> Column:
        return self.content.conversions(state.part("in"), path)

    def _enter(self, state: State) -> Changes:
        return {
            **prefix_changes("in", self.content.start(state["document"])),
            "document": None,
        }

    @staticmethod
    def _advance(step: Step, state: State) -> Changes:
        return prefix_changes("in", step(state.part("in")))

    def _problem(self, state: State) -> Column:
        return self.slot.vacancy(state["kind"]).otherwise(
            problems.wrong_type("JSON text")
        )


class PythonReader(Reader):
    """Applies a value's native Spark rules first, then its Python rules if it is still valid."""

    def __init__(
        self, type_: Type, input_type: DataType, slot: Slot, strict: bool | Column
    ):
        functions = [
            rule.function for rule in type_.rules if isinstance(rule, PythonRule)
        ]
        native_rules = [
            rule for rule in type_.rules if not isinstance(rule, PythonRule)
        ]
        self.slot = slot
        inner_slot = replace(slot, default=None)
        self.inner = reader_for(
            replace(type_, rules=native_rules), input_type, inner_slot, strict
        )
        self.steps = self.inner.steps
        call = PythonCall(
            functions, self._passed, lambda _, outcome: {"outcome": outcome}
        )
        self.python_calls = [*self.inner.python_calls, call]

    def start(self, raw: Column) -> Changes:
        return self.inner.start(raw)

    def value(self, state: State) -> Column:
        return self.slot.fill(state["kind"], state["outcome"]["value"])

    def is_clean(self, state: State) -> Column:
        return self.inner.is_clean(state) & isnull(state["outcome"]["refusal"])

    def findings(self, state: State, path: Path) -> Column:
        violation = concat(
            lit(problems.problem("rule", "")), state["outcome"]["refusal"]
        )
        return joined([self.inner.findings(state, path), if_any(path, violation)])

    def conversions(self, state: State, path: Path) -> Column:
        return self.inner.conversions(state, path)

    def _passed(self, state: State) -> Column:
        return when(self.inner.is_clean(state), self.inner.value(state))
