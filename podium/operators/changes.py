"""Validated bulk changes to the marketplace tables.

Each job takes a DataFrame of changes and returns `(tables, outcomes)`: a new
`Tables` bundle with the changed tables replaced, and one outcome row per
change with a status instead of an HTTP error.  Nothing is changed in place.

Batches behave like requests applied in `seq` order: among competing inserts
the first valid one wins, among updates the last valid one wins, and a
rejected row claims nothing.  "First valid per key" is a grouped minimum
joined back to the rows, never a window over a key, so one key holding a
third of the batch still spreads over many tasks.  Generated ids continue from
the table's largest id in `seq` order (see `assign_ids`).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.functions.parse import encode_sport
from podium.functions.text import account_key, blank_to_null, is_image_path, is_missing, upload_path
from podium.operators.accounts import taken_keys
from podium.operators.cleaning import clean_details, distinct_requests
from podium.operators.positions import assign_ids, last_id
from podium.operators.views import sales
from podium.session import sized, stable
from podium.sources import schemas
from podium.sources.tables import Tables, null_of, typed

OK = "ok"
MISSING_FIELD = "missing_field"
DUPLICATE = "duplicate"
INVALID_ROLE = "invalid_role"
NOT_ENROLLED = "not_enrolled"
NOT_FOUND = "not_found"
CONSTRAINT = "constraint"
TOO_MANY_FILES = "too_many_files"
INVALID_FILE = "invalid_file"

# Roles a sign-up form may ask for, exactly as written on the form, and the
# account table each one goes to.
FORM_ROLES = {"cliente": "client", "fotografo": "photographer"}

# Upload kinds routed to delivered photos and to the profile photo; any other
# kind goes to the portfolio.
DELIVERY_KIND = "entrega"
PROFILE_KIND = "perfil"

# Most files one upload may carry.
MAX_FILES_PER_UPLOAD = 50


def _flag(df: DataFrame, key: str | list[str], name: str, among: DataFrame | None = None) -> DataFrame:
    """Distinct keys of `df` tagged with a true `name` column, for left joins.

    With `among`, only keys that `among` refers to are kept: the table is
    semi-joined to the referenced keys first, which Spark broadcasts when
    they are few, so a small batch never shuffles a large table.
    """
    keys = [key] if isinstance(key, str) else key
    found = df.select(*keys)
    if among is not None:
        found = found.join(among.select(*keys).distinct(), keys, "left_semi")
    return found.distinct().withColumn(name, F.lit(True))


def _present(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(False))


def _numbered(rows: DataFrame, status: Column, t: Tables, table: str, out: str) -> DataFrame:
    """Outcomes with ids for ok rows: the k-th ok row by seq gets the table's last id + k."""
    checked = stable(rows.withColumn("status", status))
    ids = assign_ids(
        checked.where(F.col("status") == OK).select("seq"), [F.col("seq").asc()], last_id(t, table), out
    )
    return checked.join(ids, "seq", "left")


def _first_claims(rows: DataFrame, eligible: Column) -> DataFrame:
    """Smallest eligible seq per collated email key."""
    return rows.where(eligible).groupBy("__key").agg(F.min("seq").alias("__first"))


# ---------------------------------------------------------------- accounts


def validate_registrations(t: Tables, forms: DataFrame) -> DataFrame:
    """Status and target role of each sign-up form (no ids yet).

    Checks, first failure wins: names, email and role present (NULL or empty
    is missing; spaces are not); email free in both account tables and not
    claimed by an accepted form of smaller seq; role exactly one of
    `FORM_ROLES`.  A form's status depends only on the forms sharing its
    email, so any set of forms that holds every form of its emails can be
    checked on its own.  Adds `status` and `role_out` (NULL unless ok).
    """
    forms = forms.withColumn("__key", account_key("email"))
    missing = is_missing("first_name") | is_missing("last_name") | is_missing("email") | is_missing("role")
    valid_role = F.col("role").isin(*FORM_ROLES)
    # A sort by collated emails derives both collation keys at each comparison, a hash
    # join derives each once.  Only the accounts that the forms name are made distinct.
    taken = taken_keys(t, among=forms.select("__key")).withColumn("__taken", F.lit(True))
    rows = forms.withColumn("__missing", missing).join(taken.hint("shuffle_hash"), "__key", "left")
    rows = rows.withColumn("__taken", _present("__taken"))
    # Claims on taken emails don't matter: every form of such an email is a duplicate.
    claims = _first_claims(forms, ~missing & valid_role)
    rows = rows.join(claims.hint("shuffle_hash"), "__key", "left")
    status = (
        F.when(F.col("__missing"), MISSING_FIELD)
        .when(F.col("__taken"), DUPLICATE)
        .when(F.col("__first").isNotNull() & (F.col("seq") > F.col("__first")), DUPLICATE)
        .when(~valid_role, INVALID_ROLE)
        .otherwise(OK)
    )
    role = F.when(F.col("role") == "cliente", "client").otherwise("photographer")
    checked = rows.withColumn("status", status).withColumn("role_out", F.when(F.col("status") == OK, role))
    return checked.drop("__missing", "__taken", "__first")


def account_rows(accepted: DataFrame) -> dict[str, DataFrame]:
    """New client and photographer rows from accepted forms with `account_id`."""
    people = accepted.select(
        "account_id", "first_name", "last_name", "email", blank_to_null("phone").alias("phone"), "role_out"
    )
    clients = people.where(F.col("role_out") == "client").withColumnRenamed("account_id", "client_id")
    photographers = _new_photographers(
        people.where(F.col("role_out") == "photographer").withColumnRenamed("account_id", "photographer_id")
    )
    return {"client": clients, "photographer": photographers}


def register_accounts(t: Tables, forms: DataFrame) -> tuple[Tables, DataFrame]:
    """Sign-up forms to new clients and photographers (see `validate_registrations`).

    The k-th accepted form of a role, in seq order, gets that table's largest
    id + k.  Outcomes: seq, status, role, account_id.
    """
    checked = stable(validate_registrations(t, forms))
    base = F.when(
        F.col("role_out") == "client", last_id(t, "client")
    ).otherwise(last_id(t, "photographer"))
    ids = assign_ids(
        checked.where(F.col("status") == OK).select("seq", "role_out"), [F.col("seq").asc()], base, "account_id",
        by=["role_out"],
    )
    checked = checked.join(ids.select("seq", "account_id"), "seq", "left")
    outcomes = checked.select("seq", "status", F.col("role_out").alias("role"), "account_id")
    tables = t.append(**account_rows(checked.where(F.col("status") == OK)))
    return tables, outcomes


def _new_photographers(rows: DataFrame) -> DataFrame:
    profile = {c: null_of("photographer", c) for c in ("specialty", "experience", "about", "photo_path")}
    return typed(rows.withColumns(profile), "photographer")


def add_photographers(t: Tables, forms: DataFrame) -> tuple[Tables, DataFrame]:
    """Direct photographer inserts with only the photographer table's constraints.

    missing_field when a name or the email is NULL; duplicate when the email
    matches a stored photographer or an accepted row of smaller seq.  A
    client's email is accepted.  Outcomes: seq, status, photographer_id.
    """
    rows = forms.withColumn("__key", account_key("email")).withColumn(
        "__missing", F.col("first_name").isNull() | F.col("last_name").isNull() | F.col("email").isNull()
    )
    stored = t.photographer.select(account_key("email").alias("__key")).distinct().withColumn("__taken", F.lit(True))
    rows = rows.join(stored, "__key", "left").withColumn("__taken", _present("__taken"))
    rows = rows.join(_first_claims(rows, ~F.col("__missing") & ~F.col("__taken")), "__key", "left")
    status = (
        F.when(F.col("__missing"), MISSING_FIELD)
        .when(F.col("__taken") | (F.col("seq") != F.col("__first")), DUPLICATE)
        .otherwise(OK)
    )
    checked = _numbered(rows, status, t, "photographer", "photographer_id")
    accepted = checked.where(F.col("status") == OK).select(
        "photographer_id", "first_name", "last_name", "email", blank_to_null("phone").alias("phone")
    )
    tables = t.append(photographer=_new_photographers(accepted))
    return tables, checked.select("seq", "status", "photographer_id")


# ---------------------------------------------------------------- events


def _event_status() -> Column:
    missing = is_missing("name") | F.col("start_date").isNull() | is_missing("venue") | is_missing("organizer")
    return F.when(missing, MISSING_FIELD).otherwise(OK)


def add_events(t: Tables, requests: DataFrame) -> tuple[Tables, DataFrame]:
    """Append events needing name, start date, venue and organizer.

    The numeric sport code is stored as given (0 included); date order is not
    checked.  Outcomes: seq, status, event_id, sport_id.
    """
    checked = _numbered(requests, _event_status(), t, "sport_event", "event_id")
    checked = checked.withColumn("sport_id", F.when(F.col("status") == OK, F.col("sport_id")))
    accepted = checked.where(F.col("status") == OK)
    tables = t.append(sport_event=accepted)
    return tables, checked.select("seq", "status", "event_id", F.col("sport_id").cast("tinyint"))


def add_event_requests(t: Tables, proposals: DataFrame) -> tuple[Tables, DataFrame]:
    """Event proposals with a text sport name, mapped to its code and queued.

    Outcomes: seq, status, request_id, sport_id (both NULL when rejected).
    """
    checked = _numbered(proposals, _event_status(), t, "event_request", "request_id")
    checked = checked.withColumn("sport_id", F.when(F.col("status") == OK, encode_sport("sport")))
    accepted = checked.where(F.col("status") == OK)
    tables = t.append(event_request=accepted)
    return tables, checked.select("seq", "status", "request_id", "sport_id")


def enroll_photographers(t: Tables, pairs: DataFrame) -> tuple[Tables, DataFrame]:
    """Enrol (event_id, photographer_id) pairs; `pairs` must be distinct.

    missing_field when an id is NULL; constraint when the event or the
    photographer does not exist; duplicate when already enrolled.
    """
    rows = (
        pairs.join(_flag(t.sport_event, "event_id", "__event"), "event_id", "left")
        .join(_flag(t.photographer, "photographer_id", "__person"), "photographer_id", "left")
        .join(_flag(t.enrollment, ["event_id", "photographer_id"], "__enrolled"), ["event_id", "photographer_id"], "left")
    )
    status = (
        F.when(F.col("event_id").isNull() | F.col("photographer_id").isNull(), MISSING_FIELD)
        .when(~_present("__event") | ~_present("__person"), CONSTRAINT)
        .when(_present("__enrolled"), DUPLICATE)
        .otherwise(OK)
    )
    checked = stable(rows.withColumn("status", status))
    accepted = checked.where(F.col("status") == OK).select("event_id", "photographer_id")
    tables = t.append(enrollment=accepted)
    return tables, checked.select("event_id", "photographer_id", "status")


# ---------------------------------------------------------------- packages


def add_packages(t: Tables, rows: DataFrame) -> tuple[Tables, DataFrame]:
    """Append packages whose owner exists; the price is not checked.

    Outcomes: seq, status, package_id.
    """
    rows = rows.join(_flag(t.photographer, "photographer_id", "__owner", among=rows), "photographer_id", "left")
    status = (
        F.when(F.col("photographer_id").isNull(), MISSING_FIELD)
        .when(~_present("__owner"), CONSTRAINT)
        .otherwise(OK)
    )
    checked = _numbered(rows, status, t, "photo_package", "package_id")
    accepted = checked.where(F.col("status") == OK)
    tables = t.append(photo_package=accepted)
    return tables, checked.select("seq", "status", "package_id")


_PACKAGE_FIELDS = ["name", "price", "coverage", "description"]


def update_packages(t: Tables, edits: DataFrame) -> tuple[Tables, DataFrame]:
    """Overwrite name, price, coverage and description by package key.

    An edit applies when its package exists and it names no owner or the
    stored one; otherwise it is not_found.  The last applicable edit (largest
    seq) wins, and the owner never changes.  Outcomes: seq, package_id, status.
    """
    owners = t.photo_package.select("package_id", F.col("photographer_id").alias("__owner"))
    rows = edits.join(owners, "package_id", "left")
    applies = F.col("__owner").isNotNull() & (
        F.col("photographer_id").isNull() | (F.col("photographer_id") == F.col("__owner"))
    )
    checked = rows.withColumn("status", F.when(applies, OK).otherwise(NOT_FOUND))
    winners = (
        checked.where(F.col("status") == OK)
        .groupBy("package_id")
        .agg(F.max_by(F.struct(*_PACKAGE_FIELDS), F.col("seq")).alias("__new"))
    )
    stored = t.photo_package.join(winners, "package_id", "left")
    hit = F.col("__new").isNotNull()
    updated = stored.select(
        "package_id",
        "photographer_id",
        *[F.when(hit, F.col(f"__new.{c}")).otherwise(F.col(c)).alias(c) for c in _PACKAGE_FIELDS],
    )
    return t.replace(photo_package=updated), checked.select("seq", "package_id", "status")


# ---------------------------------------------------------------- photographers

# Profile fields a form may send under a short alias; the alias wins when both
# are sent.
PROFILE_ALIASES = {"phone": "tel", "specialty": "especial", "experience": "expo"}
PROFILE_FIELDS = ["first_name", "last_name", "email", "phone", "specialty", "experience", "about", "photo_path"]


def update_photographers(t: Tables, edits: DataFrame) -> tuple[Tables, DataFrame]:
    """Overwrite the eight profile columns of photographers.

    Aliases (`PROFILE_ALIASES`) beat the long names; an absent or empty
    optional value erases the stored one.  not_found for unknown ids;
    missing_field without names or email; duplicate when the email belongs to
    another photographer as the table stood before the batch, or an earlier
    valid edit claims it for another photographer.  The last ok edit per
    photographer wins.  Outcomes: seq, photographer_id, status.
    """
    for long_name, alias in PROFILE_ALIASES.items():
        if alias not in edits.columns:
            edits = edits.withColumn(alias, F.lit(None).cast("string"))
    values = edits.select(
        "seq",
        "photographer_id",
        "first_name",
        "last_name",
        "email",
        *[
            F.coalesce(blank_to_null(alias), blank_to_null(long_name)).alias(long_name)
            for long_name, alias in PROFILE_ALIASES.items()
        ],
        blank_to_null("about").alias("about"),
        blank_to_null("photo_path").alias("photo_path"),
    )
    others = t.photographer.select(
        account_key("email").alias("__key"), F.col("photographer_id").alias("__holder")
    )
    clash = (
        values.select("seq", "photographer_id", account_key("email").alias("__key"))
        .join(others, "__key", "inner")
        .where(F.col("__holder") != F.col("photographer_id"))
        .select("seq")
        .distinct()
        .withColumn("__clash", F.lit(True))
    )
    rows = values.join(_flag(t.photographer, "photographer_id", "__known"), "photographer_id", "left").join(
        clash, "seq", "left"
    )
    status = (
        F.when(~_present("__known"), NOT_FOUND)
        .when(is_missing("first_name") | is_missing("last_name") | is_missing("email"), MISSING_FIELD)
        .when(_present("__clash"), DUPLICATE)
        .otherwise(OK)
    )
    checked = rows.withColumn("status", status).withColumn("__key", account_key("email"))
    claims = checked.where(F.col("status") == OK).groupBy("__key").agg(
        F.min_by("photographer_id", "seq").alias("__claimant")
    )
    late = F.col("__claimant") != F.col("photographer_id")
    checked = stable(
        checked.join(claims, "__key", "left")
        .withColumn("status", F.when((F.col("status") == OK) & late, DUPLICATE).otherwise(F.col("status")))
        .drop("__key", "__claimant")
    )
    winners = (
        checked.where(F.col("status") == OK)
        .groupBy("photographer_id")
        .agg(F.max_by(F.struct(*PROFILE_FIELDS), F.col("seq")).alias("__new"))
    )
    stored = t.photographer.join(winners, "photographer_id", "left")
    hit = F.col("__new").isNotNull()
    updated = stored.select(
        "photographer_id",
        *[F.when(hit, F.col(f"__new.{c}")).otherwise(F.col(c)).alias(c) for c in PROFILE_FIELDS],
    )
    return t.replace(photographer=typed(updated, "photographer")), checked.select("seq", "photographer_id", "status")


# ---------------------------------------------------------------- deletes


def _clear(child: DataFrame, fk: str, gone: DataFrame, gone_key: str) -> tuple[DataFrame, DataFrame]:
    """Set `fk` to NULL where it points to a removed key.

    Returns the new child table and the rows that changed, with the old value
    in `old_<fk>`.
    """
    marks = gone.select(F.col(gone_key).alias("__gone_key")).distinct().withColumn("__gone", F.lit(True))
    joined = child.join(marks, F.col(fk) == F.col("__gone_key"), "left")
    cleared = joined.where(_present("__gone"))
    nulled = F.when(_present("__gone"), F.lit(None).cast(child.schema[fk].dataType)).otherwise(F.col(fk))
    kept = joined.select(*[nulled.alias(c) if c == fk else F.col(c) for c in child.columns])
    return kept, cleared.select(*child.columns).withColumnRenamed(fk, f"old_{fk}")


def delete_portfolio_photos(t: Tables, keys: DataFrame) -> tuple[Tables, DataFrame]:
    """Remove portfolio photos by photo_id.

    Outcomes: photo_id, status (ok or not_found) and the freed `path`.
    """
    wanted = keys.select("photo_id").distinct()
    stored = t.portfolio_photo.select("photo_id", "path", F.lit(True).alias("__found"))
    outcomes = wanted.join(stored, "photo_id", "left").select(
        "photo_id", F.when(_present("__found"), OK).otherwise(NOT_FOUND).alias("status"), "path"
    )
    kept = t.portfolio_photo.join(wanted, "photo_id", "left_anti")
    return t.replace(portfolio_photo=kept), outcomes


def delete_packages(t: Tables, keys: DataFrame) -> tuple[Tables, DataFrame]:
    """Remove packages; their purchases stay with package_id NULL.

    Outcomes: one row per affected purchase, purchase_id and old_package_id.
    """
    wanted = keys.select("package_id").distinct()
    kept = t.photo_package.join(wanted, "package_id", "left_anti")
    purchases, cleared = _clear(t.purchase, "package_id", wanted, "package_id")
    return t.replace(photo_package=kept, purchase=purchases), cleared.select("purchase_id", "old_package_id")


def delete_purchases(t: Tables, which: DataFrame | Column) -> tuple[Tables, DataFrame]:
    """Remove purchases; their photos stay with purchase_id NULL.

    `which` holds their ids, or is a condition on the purchases, which then needs
    no join of the table.  Outcomes: one row per affected photo, photo_id and old_purchase_id.
    """
    if isinstance(which, Column):
        hit = F.coalesce(which, F.lit(False))
        kept = t.purchase.where(~hit)
        # Only ids that photos refer to are joined with the photos' wide rows.  Often
        # these are few, and then no photo is shuffled.
        referred = t.delivered_photo.select("purchase_id").join(t.purchase.where(hit), "purchase_id", "left_semi")
        wanted = sized(referred.distinct(), "withdrawn")
    else:
        wanted = which.select("purchase_id").distinct()
        kept = t.purchase.join(wanted, "purchase_id", "left_anti")
    photos, cleared = _clear(t.delivered_photo, "purchase_id", wanted, "purchase_id")
    return t.replace(purchase=kept, delivered_photo=photos), cleared.select("photo_id", "old_purchase_id")


def delete_client_purchases(t: Tables, requests: DataFrame) -> tuple[Tables, DataFrame]:
    """Remove all of a client's purchases from one photographer at one event.

    `requests` holds distinct (photographer_id, event_id, client_id); the
    photographer is found through each purchase's package.  Outcomes: the
    three keys, `deleted` and status (ok when something was removed).
    """
    keys = ["photographer_id", "event_id", "client_id"]
    matched = sales(t).select("purchase_id", *keys).join(requests.select(*keys), keys, "left_semi")
    counts = matched.groupBy(*keys).agg(F.count(F.lit(1)).alias("deleted"))
    outcomes = requests.select(*keys).join(counts, keys, "left").select(
        *keys, F.coalesce("deleted", F.lit(0).cast("bigint")).alias("deleted")
    ).withColumn("status", F.when(F.col("deleted") > 0, OK).otherwise(NOT_FOUND))
    tables, _ = delete_purchases(t, matched.select("purchase_id"))
    return tables, outcomes


def _count(name: str, rows: DataFrame, column: str) -> DataFrame:
    return rows.agg(F.count(F.lit(1)).alias(column)).select(F.lit(name).alias("table_name"), column)


def cascade_delete(t: Tables, table: str, keys: DataFrame) -> tuple[Tables, DataFrame]:
    """Delete rows of `table` by key and follow every foreign key.

    Children under "cascade" are removed in turn (their own children
    followed too); children under "set_null" keep their rows with the
    reference cleared.  Report: one row per touched table with `removed` and
    `cleared` counts.  Afterwards no reference points to a removed row.
    """
    key = schemas.KEYS[table]
    pending = [(table, keys.select(F.col(key)).distinct())]
    removed: dict[str, DataFrame] = {}
    while pending:
        name, gone = pending.pop(0)
        k = schemas.KEYS.get(name)
        if k is not None:
            gone_rows = t[name].join(gone.select(k), k, "left_semi")
        else:
            gone_rows = gone
        removed[name] = gone_rows if name not in removed else removed[name].unionByName(gone_rows)
        for child, column, parent, action in schemas.FOREIGN_KEYS:
            if parent == name and action == "cascade":
                parent_keys = gone_rows.select(F.col(k).alias(column))
                pending.append((child, t[child].join(parent_keys, column, "left_semi")))
    new: dict[str, DataFrame] = {}
    counts = []
    for name, rows in removed.items():
        k = schemas.KEYS.get(name)
        cols = [k] if k else list(t[name].columns)
        new[name] = t[name].join(rows.select(*cols).distinct(), cols, "left_anti")
        counts.append(_count(name, rows, "removed"))
    for child, column, parent, action in schemas.FOREIGN_KEYS:
        if action != "set_null" or parent not in removed:
            continue
        gone = removed[parent].select(F.col(schemas.KEYS[parent]).alias("__gone_key"))
        current = new.get(child, t[child])
        new[child], cleared_rows = _clear(current, column, gone, "__gone_key")
        counts.append(_count(child, cleared_rows, "cleared"))
    report = reduce(DataFrame.unionByName, [c.select("table_name", F.col(c.columns[1]).alias("n"), F.lit(c.columns[1]).alias("kind")) for c in counts])
    report = report.groupBy("table_name").agg(
        F.sum(F.when(F.col("kind") == "removed", F.col("n")).otherwise(0)).cast("bigint").alias("removed"),
        F.sum(F.when(F.col("kind") == "cleared", F.col("n")).otherwise(0)).cast("bigint").alias("cleared"),
    )
    return t.replace(**new), report


def cascade_delete_photographers(t: Tables, keys: DataFrame) -> tuple[Tables, DataFrame]:
    """Delete photographers and follow the foreign keys (see `cascade_delete`).

    Packages and enrolments cascade; purchases of removed packages, delivered
    and portfolio photos of removed photographers get a NULL reference.
    Every table a photographer delete can touch gets a report row.
    """
    tables, report = cascade_delete(t, "photographer", keys)
    touched = ["photographer", "photo_package", "enrollment", "purchase", "delivered_photo", "portfolio_photo"]
    names = t.photographer.sparkSession.createDataFrame([(n,) for n in touched], "table_name string")
    full = names.join(report, "table_name", "left").select(
        "table_name",
        F.coalesce("removed", F.lit(0).cast("bigint")).alias("removed"),
        F.coalesce("cleared", F.lit(0).cast("bigint")).alias("cleared"),
    )
    return tables, full


# ---------------------------------------------------------------- purchases


def _absent_id(c: str) -> Column:
    """A form id that refers to nothing: NULL or 0."""
    return F.col(c).isNull() | (F.col(c) == 0)


def ingest_purchase_requests(t: Tables, requests: DataFrame, as_of) -> tuple[Tables, DataFrame]:
    """Checkout carts to purchases, one outcome per distinct seq.

    First failure wins: missing_field when an id is NULL or 0; not_enrolled
    when the package is unknown or its owner is not enrolled in the event;
    constraint when the client is unknown.  Accepted carts become purchases
    dated `as_of` (a date, or a column of the carts), not delivered, with
    cleaned athlete details.
    Outcomes: seq, status, purchase_id.
    """
    req = distinct_requests(requests).drop("photographer_id")
    owners = t.photo_package.select("package_id", F.col("photographer_id").alias("__owner"))
    enrolled = _flag(
        t.enrollment.select("event_id", F.col("photographer_id").alias("__owner")), ["event_id", "__owner"], "__enrolled"
    )
    rows = (
        req.join(owners, "package_id", "left")
        .join(enrolled, ["event_id", "__owner"], "left")
        .join(_flag(t.client, "client_id", "__client", among=req), "client_id", "left")
    )
    status = (
        F.when(_absent_id("package_id") | _absent_id("client_id") | _absent_id("event_id"), MISSING_FIELD)
        .when(F.col("__owner").isNull() | ~_present("__enrolled"), NOT_ENROLLED)
        .when(~_present("__client"), CONSTRAINT)
        .otherwise(OK)
    )
    checked = _numbered(rows, status, t, "purchase", "purchase_id")
    accepted = clean_details(checked.where(F.col("status") == OK)).withColumns(
        {"purchase_date": (as_of if isinstance(as_of, Column) else F.lit(as_of)).cast("date"), "delivered": F.lit(False)}
    )
    tables = t.append(purchase=accepted)
    return tables, checked.select("seq", "status", "purchase_id")


# ---------------------------------------------------------------- photo uploads


def utc_date(c: str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(F.col(c)) / F.lit(86_400_000_000)).cast("int"))


def photo_manifest(uploads: DataFrame) -> DataFrame:
    """One metadata row per uploaded file (records sharing a seq are copies).

    Path normalised to a relative '/' path, photo_date the UTC upload date,
    is_image by file ending, files_in_upload the upload's distinct files.
    """
    files = uploads.dropDuplicates(["seq"])
    sizes = files.groupBy("upload_id").agg(F.count(F.lit(1)).alias("files_in_upload"))
    return files.join(sizes, "upload_id", "inner").select(
        "seq",
        "upload_id",
        "photographer_id",
        "purchase_id",
        "kind",
        upload_path("path").alias("path"),
        utc_date("uploaded_at").alias("photo_date"),
        is_image_path("path").alias("is_image"),
        "files_in_upload",
    )


def validate_uploads(t: Tables, manifest: DataFrame) -> DataFrame:
    """One outcome per upload: upload_id, target, files, status.

    First failure wins: too_many_files; missing_field (no photographer, or a
    delivery without purchase); constraint (unknown photographer, or a
    delivery's unknown purchase); invalid_file (a delivery with a non-image).
    """
    per_upload = manifest.groupBy("upload_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.max("kind").alias("kind"),
        F.max("photographer_id").alias("photographer_id"),
        F.max("purchase_id").alias("purchase_id"),
        F.bool_or(~F.col("is_image")).alias("__non_image"),
    )
    target = F.when(F.col("kind") == PROFILE_KIND, "profile").when(F.col("kind") == DELIVERY_KIND, "delivery").otherwise(
        "portfolio"
    )
    rows = (
        per_upload.withColumn("target", target)
        .join(_flag(t.photographer, "photographer_id", "__person", among=per_upload), "photographer_id", "left")
        .join(_flag(t.purchase, "purchase_id", "__purchase", among=per_upload), "purchase_id", "left")
    )
    delivery = F.col("target") == "delivery"
    status = (
        F.when(F.col("files") > MAX_FILES_PER_UPLOAD, TOO_MANY_FILES)
        .when(F.col("photographer_id").isNull() | (delivery & F.col("purchase_id").isNull()), MISSING_FIELD)
        .when(~_present("__person") | (delivery & ~_present("__purchase")), CONSTRAINT)
        .when(delivery & F.col("__non_image"), INVALID_FILE)
        .otherwise(OK)
    )
    return rows.select("upload_id", "target", "files", status.alias("status"))


def deliver_photos(t: Tables, files: DataFrame) -> Tables:
    """Append accepted delivery files as delivered photos and mark their purchases delivered.

    `files` are manifest rows (seq, photo_date, path, purchase_id,
    photographer_id).  New photo ids continue the table's ids in seq order,
    unless the files already carry a `photo_id`.  Whether the uploader owns
    the purchase's package is not checked.
    """
    photos = files if "photo_id" in files.columns else assign_ids(
        files, [F.col("seq").asc()], last_id(t, "delivered_photo"), "photo_id"
    )
    delivered = files.select("purchase_id").distinct().withColumn("__now", F.lit(True))
    purchase = t.purchase.join(delivered, "purchase_id", "left").withColumn(
        "delivered", F.when(_present("__now"), F.lit(True)).otherwise(F.col("delivered"))
    )
    return t.append(delivered_photo=photos).replace(purchase=typed(purchase, "purchase"))


def add_portfolio_photos(t: Tables, files: DataFrame) -> Tables:
    """Append one portfolio photo per accepted file, ids continuing in seq order
    unless the files already carry a `photo_id`."""
    photos = files if "photo_id" in files.columns else assign_ids(
        files, [F.col("seq").asc()], last_id(t, "portfolio_photo"), "photo_id"
    )
    return t.append(portfolio_photo=photos)


def latest_profile_photos(files: DataFrame) -> DataFrame:
    """Each photographer's new profile photo: photographer_id, photo_date, path.

    The latest upload (largest upload_id) wins, with its smallest-seq file.
    """
    latest = files.groupBy("photographer_id").agg(F.max("upload_id").alias("upload_id"))
    return (
        files.join(latest, ["photographer_id", "upload_id"], "left_semi")
        .groupBy("photographer_id")
        .agg(F.min_by(F.struct("photo_date", "path"), F.col("seq")).alias("__f"))
        .select("photographer_id", "__f.photo_date", "__f.path")
    )


def replace_profile_photos(t: Tables, files: DataFrame) -> Tables:
    """Upsert one profile photo per photographer (see `latest_profile_photos`); others' rows stay as stored."""
    chosen = latest_profile_photos(files)
    kept = t.profile_photo.join(chosen.select("photographer_id"), "photographer_id", "left_anti")
    return t.replace(profile_photo=kept.unionByName(typed(chosen, "profile_photo")))


def show_profile_photos(t: Tables, files: DataFrame) -> Tables:
    """Put photographers' new profile photos on their profiles, as '/' and the path."""
    chosen = latest_profile_photos(files).select("photographer_id", F.concat(F.lit("/"), "path").alias("__path"))
    shown = t.photographer.join(chosen, "photographer_id", "left").withColumn("photo_path", F.coalesce("__path", "photo_path"))
    return t.replace(photographer=typed(shown, "photographer"))


def apply_uploads(t: Tables, manifest: DataFrame, outcomes: DataFrame) -> Tables:
    """Write the files of accepted uploads to the table of their target."""
    accepted = outcomes.where(F.col("status") == OK).select("upload_id", "target")
    files = manifest.join(accepted, "upload_id", "inner")
    # Delivered and portfolio photos are numbered in one pass, each target
    # continuing its own table's ids in seq order.
    base = F.when(F.col("target") == "delivery", last_id(t, "delivered_photo")).otherwise(
        last_id(t, "portfolio_photo")
    )
    numbered = assign_ids(
        files.where(F.col("target") != "profile"), [F.col("seq").asc()], base, "photo_id", by=["target"]
    )
    t = deliver_photos(t, numbered.where(F.col("target") == "delivery"))
    t = add_portfolio_photos(t, numbered.where(F.col("target") == "portfolio"))
    return replace_profile_photos(t, files.where(F.col("target") == "profile"))


def ingest_photo_uploads(t: Tables, uploads: DataFrame) -> tuple[Tables, DataFrame]:
    """Route uploaded files to delivered, portfolio or profile photos.

    The manifest and the outcomes are checkpointed once: every table written
    afterwards derives from them, and would otherwise repeat the validation.
    """
    manifest = stable(photo_manifest(uploads))
    outcomes = stable(validate_uploads(t, manifest))
    return apply_uploads(t, manifest, outcomes), outcomes
