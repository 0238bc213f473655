"""Column expressions over audit events delivered through a message queue.

A queue batch carries ``Records``, an array of ``struct<messageId, body>``.  A body is an
audit event as JSON text, or a notification envelope whose ``Message`` string holds that
JSON.  Every rule below is a built-in Spark expression, so the whole alert job runs inside
whole-stage code generation with no Python in the data path, and one malformed record only
turns its own columns NULL instead of failing the batch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# User agents that, matched exactly, mark a console or browser session.
CONSOLE_AGENTS = ("console.amazonaws.com", "Coral/Jakarta", "Coral/Netty4")

# Regular expressions (searched anywhere, case-sensitive) that also mark a console session.
CONSOLE_AGENT_PATTERNS = (
    "signin.amazonaws.com(.*)",
    "^S3Console",
    "^Mozilla/",
    "^console(.*)amazonaws.com(.*)",
    "^aws-internal(.*)AWSLambdaConsole(.*)",
)

# Event names the alert job never reports.
IGNORED_EVENT_NAMES = (
    "DownloadDBLogFilePortion",
    "TestScheduleExpression",
    "TestEventPattern",
    "LookupEvents",
    "listDnssec",
    "Decrypt",
    "REST.GET.OBJECT_LOCK_CONFIGURATION",
    "ConsoleLogin",
    "AddCommunicationToCase",
    "ResolveCase",
    "CreateCase",
    "DescribeCases",
    "CreateSecret",
    "PutSecretValue",
    "PutCredentials",
    "DeleteSession",
    "CreateSession",
)

# Event names that count as manual instance or function changes.
MANUAL_CHANGE_EVENTS = ("TerminateInstances", "StopInstances", "RebootInstances", "UpdateFunctionCode")

# Event-name prefixes of read-only calls.
READ_ONLY_PREFIXES = ("Get", "Describe", "List", "Head")

# Substrings of the resource text that mark forwarder or replay resources.
SUPPRESSED_RESOURCE_MARKERS = ("-forwarder", "-fwdr", "-rpy", "-replay")

# An e-mail address found anywhere in a text.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"

# Marker of a replayed session in the session issuer's name.
REPLAY_MARKER = "/replay/"

# The accepted event-time layout: year-month-dayThour:minute:secondZ.
EVENT_TIME_PATTERN = r"^(\d{4})-(\d{1,2})-(\d{1,2})T(\d{1,2}):(\d{1,2}):(\d{1,2})Z\z"

# English weekday names, Sunday first (Spark's dayofweek numbers Sunday 1).
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

# English month names, January first.
MONTH_NAMES = (
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
)

# Outcome labels, in the order the alert job applies its rules.
OUTCOMES = (
    "bad_json",
    "missing_field",
    "ignored_event",
    "bad_time",
    "bad_request_parameters",
    "suppressed_resource",
    "not_human",
    "alert",
)

# Outcomes that mean the record itself is malformed (as opposed to filtered by a rule).
MALFORMED_OUTCOMES = ("bad_json", "missing_field", "bad_time", "bad_request_parameters")

_IDENTITY_SCHEMA = (
    "struct<principalId:string,arn:string,"
    "sessionContext:struct<sessionIssuer:struct<userName:string>>>"
)
_SESSION_SCHEMA = "struct<sessionIssuer:struct<userName:string>>"
_TEXT_MAP = "map<string,string>"


# JSON as the standard has it: single quotes do not delimit strings.
_STRICT = {"allowSingleQuotes": "false"}


def json_object(text: Column) -> Column:
    """Top-level map of a JSON object (values as JSON text, strings decoded), NULL for anything else.

    The text is parsed as the only element of an array, so text after the object is an error.
    """
    rows = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<{_TEXT_MAP}>", _STRICT)
    return F.when(F.size(rows) == 1, rows[0])


def is_json_object(text: Column) -> Column:
    """True when ``text`` parses as a JSON object; false for NULL, empty, malformed or non-object text."""
    return F.json_object_keys(text).isNotNull()


def unwrap_envelope(body: Column) -> Column:
    """Struct ``<wrapped, valid, event, fields>`` for one record body.

    A body that is a JSON object with a top-level ``Message`` key is an envelope: ``event``
    is the decoded text of ``Message`` (one level only).  Otherwise ``event`` is the body.
    ``valid`` is true only when the event itself is a JSON object and, for an envelope,
    ``Message`` was a string.  ``fields`` is the event's top-level map (values as JSON text,
    strings decoded); a body that is not an envelope is parsed only once, and an
    envelope's body once more only to check the type of ``Message``.
    """
    top = json_object(body)
    wrapped = F.coalesce(F.map_contains_key(top, "Message"), F.lit(False))
    message = F.try_element_at(top, F.lit("Message"))
    message_type = F.schema_of_variant(
        F.try_variant_get(F.try_parse_json(body), "$.Message", "variant")
    )
    # When the body cannot become a VARIANT (duplicate keys), trust the decoded text.
    message_is_text = F.coalesce(message_type == F.lit("STRING"), F.lit(True))
    inner = json_object(message)
    event = F.when(wrapped, message).otherwise(body)
    valid = F.when(wrapped, message_is_text & inner.isNotNull()).otherwise(top.isNotNull())
    fields = F.when(wrapped, inner).otherwise(top)
    return F.struct(
        wrapped.alias("wrapped"), valid.alias("valid"), event.alias("event"), fields.alias("fields")
    )


def event_fields(top: Column, event: Column) -> Column:
    """Struct of the raw fields the alert rules need, from an event's top-level map and its text.

    ``user_agent``, ``arn``, ``event_name`` and ``event_time`` are NULL when absent or JSON
    null; ``principal_id`` and ``issuer_name`` default to ``''``.  The issuer is read from a
    top-level ``sessionContext`` first, then from ``userIdentity.sessionContext``.
    ``request_parameters`` is the JSON text of ``requestParameters`` (``'null'`` for JSON
    null, a quoted string for a string, NULL when the key is absent).  Non-string values in text fields come back as
    compact JSON text.
    """
    identity = F.from_json(F.try_element_at(top, F.lit("userIdentity")), _IDENTITY_SCHEMA)
    session = F.from_json(F.try_element_at(top, F.lit("sessionContext")), _SESSION_SCHEMA)
    decoded = F.try_element_at(top, F.lit("requestParameters"))
    # The map no longer tells a string from other values; the rare text that may be one is looked at again.
    typed = F.try_variant_get(F.try_parse_json(event), "$.requestParameters", "variant")
    quoted = event.rlike(r'"requestParameters"\s*:\s*"') & (F.schema_of_variant(typed) == "STRING")
    request_parameters = F.when(
        F.map_contains_key(top, "requestParameters"),
        F.when(quoted, F.to_json(typed)).otherwise(F.coalesce(decoded, F.lit("null"))),
    )
    return F.struct(
        F.try_element_at(top, F.lit("userAgent")).alias("user_agent"),
        F.coalesce(identity["principalId"], F.lit("")).alias("principal_id"),
        identity["arn"].alias("arn"),
        F.try_element_at(top, F.lit("eventName")).alias("event_name"),
        F.try_element_at(top, F.lit("eventTime")).alias("event_time"),
        F.coalesce(
            session["sessionIssuer"]["userName"],
            identity["sessionContext"]["sessionIssuer"]["userName"],
            F.lit(""),
        ).alias("issuer_name"),
        request_parameters.alias("request_parameters"),
    )


def contains_email(text: Column) -> Column:
    """True when an e-mail address occurs anywhere in ``text``; NULL text gives false."""
    return F.coalesce(text.rlike(EMAIL_PATTERN), F.lit(False))


def principal_segment(principal_id: Column) -> Column:
    """The part of the principal id between its first ``:`` and the next ``:`` (or the end)."""
    return F.split_part(principal_id, F.lit(":"), F.lit(2))


def principal_user_id(principal_id: Column) -> Column:
    """The principal segment up to its first ``@``; ``'N/A'`` when the id holds no ``:``."""
    return F.when(
        principal_id.contains(":"),
        F.substring_index(principal_segment(principal_id), "@", 1),
    ).otherwise(F.lit("N/A"))


def principal_email(principal_id: Column) -> Column:
    """The whole principal segment when it holds an e-mail address, else NULL."""
    segment = principal_segment(principal_id)
    return F.when(principal_id.contains(":") & contains_email(segment), segment)


def is_console_agent(user_agent: Column) -> Column:
    """True for console or browser user agents; NULL or empty agents are false."""
    pattern = "|".join(f"(?:{p})" for p in CONSOLE_AGENT_PATTERNS)
    matched = user_agent.isin(*CONSOLE_AGENTS) | user_agent.rlike(pattern)
    return F.coalesce((user_agent != F.lit("")) & matched, F.lit(False))


def is_replay(issuer_name: Column) -> Column:
    """True when the session issuer's name marks a replayed session."""
    return F.coalesce(issuer_name.contains(REPLAY_MARKER), F.lit(False))


def is_read_only(event_name: Column) -> Column:
    """True when the event name starts with a read-only prefix (case-sensitive); NULL is false."""
    test = F.lit(False)
    for prefix in READ_ONLY_PREFIXES:
        test = test | event_name.startswith(prefix)
    return F.coalesce(test, F.lit(False))


def is_ignored_event(event_name: Column) -> Column:
    """True when the event name is exactly one of the ignored names."""
    return F.coalesce(event_name.isin(*IGNORED_EVENT_NAMES), F.lit(False))


def is_manual_change(event_name: Column, issuer_name: Column, principal_id: Column) -> Column:
    """A manual instance or function change, outside a replay session, by a principal with an e-mail."""
    return F.coalesce(
        event_name.isin(*MANUAL_CHANGE_EVENTS)
        & ~is_replay(issuer_name)
        & principal_email(principal_id).isNotNull(),
        F.lit(False),
    )


def event_timestamp(event_time: Column) -> Column:
    """A valid ``yyyy-M-dTH:m:sZ`` event time as a zone-less timestamp (UTC); anything else NULL."""
    def part(i: int) -> Column:
        return F.regexp_extract(event_time, EVENT_TIME_PATTERN, i).try_cast("int")

    matched = F.coalesce(event_time.rlike(EVENT_TIME_PATTERN), F.lit(False))
    year, month, day, hour, minute, second = (part(i) for i in range(1, 7))
    stamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    return F.when(matched & (year >= 1) & (second <= 59), stamp)


def seconds_since_epoch(stamp: Column) -> Column:
    """Whole seconds from 1970 to a zone-less timestamp, whatever the session's time zone."""
    days = F.datediff(F.to_date(stamp), F.lit("1970-01-01").cast("date")).cast("bigint")
    return days * 86400 + F.hour(stamp) * 3600 + F.minute(stamp) * 60 + F.floor(F.second(stamp)).cast("bigint")


def event_time_text(event_time: Column) -> Column:
    """Render a valid ``yyyy-M-dTH:m:sZ`` time as English text in UTC; anything else gives NULL.

    ``2024-01-07T00:02:03Z`` becomes ``Sunday, January 07, 2024 12:02:03 AM UTC``.  The
    fields are taken from the text itself and rebuilt, so the session time zone never
    shifts the result.
    """
    def part(i: int) -> Column:
        return F.regexp_extract(event_time, EVENT_TIME_PATTERN, i).try_cast("int")

    matched = F.coalesce(event_time.rlike(EVENT_TIME_PATTERN), F.lit(False))
    year, month, day, hour, minute, second = (part(i) for i in range(1, 7))
    stamp = F.try_make_timestamp_ntz(year, month, day, hour, minute, second)
    valid = matched & (year >= 1) & (second <= 59) & stamp.isNotNull()
    weekday = F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.dayofweek(stamp))
    month_name = F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), month)
    hour12 = ((hour + 11) % 12) + 1
    meridiem = F.when(hour < 12, F.lit("AM")).otherwise(F.lit("PM"))
    text = F.format_string(
        "%s, %s %02d, %d %02d:%02d:%02d %s UTC",
        weekday, month_name, day, year, hour12, minute, second, meridiem,
    )
    return F.when(valid, text)


def first_request_parameter(request_parameters: Column) -> Column:
    """Struct ``<params_ok, resource>`` from the raw ``requestParameters`` JSON text.

    Absent parameters or an empty object give ``'N/A: N/A'``.  A non-empty object gives its
    first key in document order, ``': '`` and the value (strings decoded, anything else as
    compact JSON).  JSON null or a non-object gives a NULL resource and ``params_ok`` false.
    """
    parsed = json_object(request_parameters)
    first = F.try_element_at(F.map_entries(parsed), F.lit(1))
    resource = (
        F.when(request_parameters.isNull(), F.lit("N/A: N/A"))
        .when(parsed.isNull(), F.lit(None).cast("string"))
        .when(F.size(parsed) == 0, F.lit("N/A: N/A"))
        .otherwise(F.concat(first["key"], F.lit(": "), F.coalesce(first["value"], F.lit("null"))))
    )
    params_ok = request_parameters.isNull() | parsed.isNotNull()
    return F.struct(params_ok.alias("params_ok"), resource.alias("resource"))


def is_suppressed_resource(resource: Column) -> Column:
    """True when the resource text contains a forwarder or replay marker (case-sensitive)."""
    test = F.lit(False)
    for marker in SUPPRESSED_RESOURCE_MARKERS:
        test = test | resource.contains(marker)
    return F.coalesce(test, F.lit(False))


def alert_text(
    user_id: Column, arn: Column, event_name: Column, time_text: Column, resource: Column
) -> Column:
    """The chat message of one alert: a title line and five labelled lines, each ending in a newline."""
    return F.concat(
        F.lit("*Manual AWS Change Detected:*\n*User ID:* `"), user_id,
        F.lit("`\n*User Identity ARN:* `"), arn,
        F.lit("`\n*Event:* "), event_name,
        F.lit("\n*Time:* :clock1: "), time_text,
        F.lit("\n*Resource Info:* ```"), resource,
        F.lit("```\n"),
    )
