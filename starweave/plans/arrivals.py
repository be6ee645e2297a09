"""The arrivals star: traveller arrival records, city temperatures, city census
figures and code lists, cleaned and modelled into a fact with date, state and
country dimensions, written under one root and checked.

Code lists (countries, states, value labels, name overrides) are fixed-size
tables; joins against them are broadcast explicitly.  Everything that grows
with the data (arrivals, readings, census rows) stays distributed.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starweave import session as sw_session
from starweave.functions.columns import (TRAVEL_MODES, VISA_CATEGORIES, date_sequence,
                                         decode_enum, divide_as, normalize_name,
                                         parse_iso_date, sas_days_to_date,
                                         strip_label, text_to_float, text_to_int,
                                         truncate_to_int, weekday_from_sunday1)
from starweave.operators import loads
from starweave.operators.clean import column_name_report, null_outside_domain, replace_from_table
from starweave.operators.quality import (check_not_empty, duplicate_profile, foreign_key_report,
                                         foreign_key_reports, raise_on_failure)
from starweave.operators.reshape import pivot_max, pivot_values
from starweave.plans.ports import PORT_BLOCK, port_dimension
from starweave.sources.files import numbered_lines, scan_delimited, scan_parquet
from starweave.sources.tables import read_table

# The value-label block that lists country codes.
COUNTRY_BLOCK = "i94cntyl"

# Override lists in the name-override table.
LABEL_OVERRIDES = "country_labels"
TEMPERATURE_OVERRIDES = "temperature_countries"

# First date kept from the temperature series.
TEMPERATURE_SINCE = "1993-01-01"

# Names of the star's tables under the output root.
STAR_TABLES = ("immigration", "date", "us_state", "country")


def _override_pairs(overrides: DataFrame, which: str) -> DataFrame:
    """One override list; copies are collapsed by :func:`replace_from_table`."""
    return overrides.where(F.col("list") == which).select("source_name", "target_name")


# ------------------------------------------------------------------ code lists

def value_label_lines(lines: DataFrame, block: str) -> DataFrame:
    """The lines of one value-label block, as (line_no, line).

    The block is the lines after the first line containing ``block``, up to
    the first line that is blank after trimming.  Its bounds are two scalar
    aggregates over the lines; the file is never read on the driver.
    """
    start = lines.where(F.col("line").contains(block)).agg(F.min("line_no")).scalar()
    after = lines.where(F.col("line_no") > start)
    blank = F.regexp_replace("line", r"^\s+|\s+$", "") == ""
    end = after.where(blank).agg(F.min("line_no")).scalar()
    return after.where(end.isNull() | (F.col("line_no") < end)).select("line_no", "line")


def parse_value_labels(lines: DataFrame, block: str = COUNTRY_BLOCK) -> DataFrame:
    """(label, code) rows of a value-label block with integer codes.

    Code is the text before the first '=' as int (NULL if not an integer);
    label is the text up to the next '=', stripped of blanks, semicolons and
    single quotes at both ends.
    """
    body = value_label_lines(lines, block)
    parts = F.split(F.col("line"), "=", -1)
    code = F.regexp_replace(F.substring_index("line", "=", 1), r"^\s+|\s+$", "")
    return body.select(strip_label(F.try_element_at(parts, F.lit(2))).alias("label"),
                       code.try_cast("int").alias("code"))


def parse_value_label_text(lines: DataFrame, block: str = PORT_BLOCK) -> DataFrame:
    """(label, code) rows of a value-label block with quoted text codes, such as
    ports; both sides are stripped the same way."""
    body = value_label_lines(lines, block)
    parts = F.split(F.col("line"), "=", -1)
    return body.select(strip_label(F.try_element_at(parts, F.lit(2))).alias("label"),
                       strip_label(F.substring_index("line", "=", 1)).alias("code"))


def country_crosswalk(countries: DataFrame, labels: DataFrame, overrides: DataFrame,
                      on_ambiguous: str = "fanout") -> DataFrame:
    """Every standard country with its source-system code, or NULL.

    Country names are normalised (upper case, bracketed parts removed,
    trailing blanks trimmed), corrected by the ``country_labels`` overrides
    and matched exactly to the labels.  A country matching two labels gives
    two rows (``on_ambiguous='fanout'``); ``'null'`` gives one row with NULL
    code instead and ``'error'`` raises.
    """
    names = countries.select(F.col("Country").alias("country"),
                             F.col("Alpha3Code").alias("alpha3"),
                             normalize_name("Country").alias("__name"))
    names = replace_from_table(names, "__name", F.broadcast(_override_pairs(overrides,
                                                                          LABEL_OVERRIDES)))
    lab = labels.select(F.col("label").alias("__name"), F.col("code").alias("i94_code"))
    out = names.join(F.broadcast(lab), "__name", "left").select("country", "alpha3", "i94_code")
    if on_ambiguous == "fanout":
        return out
    counted = out.groupBy("country", "alpha3").agg(
        F.count("i94_code").alias("__n"), F.min("i94_code").alias("__code"))
    if on_ambiguous == "error":
        bad = counted.where(F.col("__n") > 1).collect()
        if bad:
            raise ValueError(f"countries matching several labels: {[r['country'] for r in bad]}")
        return out
    if on_ambiguous == "null":
        return counted.select("country", "alpha3",
                              F.when(F.col("__n") == 1, F.col("__code")).alias("i94_code"))
    raise ValueError(f"unknown on_ambiguous {on_ambiguous!r}")


# ------------------------------------------------------------------ arrivals

def clean_arrivals(raw: DataFrame, crosswalk: DataFrame, states: DataFrame,
                   carry: Sequence[str] = ()) -> DataFrame:
    """Typed, decoded arrival rows with standard country codes, and the ``carry`` columns.

    Each record gives one row per crosswalk match of its citizenship code,
    times one per match of its residence code (no match: one row with NULL).
    The crosswalk is bounded by the fixed country list, so it is broadcast
    and the arrivals are never shuffled for these joins.
    """
    cw = F.broadcast(crosswalk.where(F.col("i94_code").isNotNull())
                     .select("i94_code", "alpha3"))
    r = raw.select(
        truncate_to_int("cicid").alias("Id"),
        truncate_to_int("i94cit").alias("__cit"), truncate_to_int("i94res").alias("__res"),
        F.col("i94port").alias("PortOfArrival"),
        sas_days_to_date("arrdate").alias("DateOfArrival"),
        decode_enum("i94mode", TRAVEL_MODES).alias("ModeOfTravel"),
        F.col("i94addr").alias("StateOfArrival"),
        sas_days_to_date("depdate").alias("DateOfDeparture"),
        truncate_to_int("i94bir").alias("Age"),
        decode_enum("i94visa", VISA_CATEGORIES).alias("VisaCategory"),
        truncate_to_int("biryear").alias("YearOfBirth"),
        F.col("gender").alias("Gender"), F.col("airline").alias("Airline"),
        F.col("fltno").alias("FlightNumber"), F.col("visatype").alias("VisaType"), *carry)
    cit = cw.select(F.col("i94_code").alias("__cit"), F.col("alpha3").alias("CountryCitizenship"))
    res = cw.select(F.col("i94_code").alias("__res"), F.col("alpha3").alias("CountryResidence"))
    r = r.join(cit, "__cit", "left").join(res, "__res", "left")
    r = null_outside_domain(r, "StateOfArrival", F.broadcast(states), "Code")
    return r.select("Id", "CountryCitizenship", "CountryResidence", "PortOfArrival",
                    "DateOfArrival", "ModeOfTravel", "StateOfArrival", "DateOfDeparture", "Age",
                    "VisaCategory", "YearOfBirth", "Gender", "Airline", "FlightNumber",
                    "VisaType", *carry)


def arrivals_fact(clean: DataFrame) -> DataFrame:
    """The fact under its final column names."""
    return clean.withColumnsRenamed({"PortOfArrival": "Port", "DateOfArrival": "Date",
                                     "StateOfArrival": "State"})


def calendar_dates(fact: DataFrame) -> DataFrame:
    """One row per day of every calendar year that has an arrival.

    ``fact`` needs only a ``Date`` column (the raw records' arrival dates give
    the same years as the fact, without its joins).  The distinct years are few;
    each is expanded by ``sequence`` to at most 366 rows.
    """
    years = fact.select(F.year("Date").alias("__y")).where("__y IS NOT NULL").distinct()
    days = years.select(date_sequence(F.make_date("__y", F.lit(1), F.lit(1)),
                                      F.make_date("__y", F.lit(12), F.lit(31))).alias("Date"))
    d = F.col("Date")
    return days.select(d, F.dayofmonth(d).alias("Day"), F.month(d).alias("Month"),
                       F.year(d).alias("Year"), weekday_from_sunday1(d).alias("DayOfWeek"),
                       F.weekofyear(d).alias("WeekOfYear"))


# ------------------------------------------------------------------ temperatures and countries

def city_temperature_means(readings: DataFrame, countries: DataFrame,
                           overrides: DataFrame, since: str = TEMPERATURE_SINCE) -> DataFrame:
    """Mean whole-degree temperature per city name since ``since``, with the
    country's standard code.

    Readings are truncated toward zero before averaging; unparseable or
    missing readings are dropped.  Cities of one name in several countries
    merge (the key is the name); descriptive columns come from the city's
    least row, so the choice is repeatable.
    """
    fixed = replace_from_table(readings, "Country",
                               F.broadcast(_override_pairs(overrides, TEMPERATURE_OVERRIDES)))
    codes = F.broadcast(countries.select(F.col("Country").alias("__cname"),
                                         F.col("Alpha3Code").alias("__code"))
                        .dropDuplicates(["__cname"]))
    whole = truncate_to_int(F.col("AverageTemperature").try_cast("double"))
    rows = (fixed.select("City", "Latitude", "Longitude", F.col("Country").alias("CountryName"),
                         whole.alias("__t"), parse_iso_date("dt").alias("__dt"))
            .where(F.col("__t").isNotNull() & (F.col("__dt") >= F.lit(since).cast("date"))))
    rows = rows.join(codes, rows["CountryName"] == codes["__cname"], "left")
    agg = rows.groupBy("City").agg(
        F.avg("__t").alias("AverageTemperature"),
        F.min(F.struct(F.col("__code").alias("Country"), "CountryName", "Latitude",
                       "Longitude")).alias("__c"))
    return agg.select("City", "AverageTemperature", "__c.Country", "__c.CountryName",
                      "__c.Latitude", "__c.Longitude")


def country_summary(city_means: DataFrame) -> DataFrame:
    """Per country code (cities without a code form one NULL group): the least
    name and the unweighted mean of the city means."""
    return (city_means.groupBy(F.col("Country").alias("Code"))
            .agg(F.min("CountryName").alias("Name"),
                 F.avg("AverageTemperature").alias("AverageTemperature")))


# ------------------------------------------------------------------ census

CITY_FIGURES = (("MedianAge", "float"), ("MalePopulation", "int"), ("FemalePopulation", "int"),
                ("TotalPopulation", "int"), ("NumberOfVeterans", "int"), ("ForeignBorn", "int"),
                ("AverageHouseholdSize", "float"), ("StateCode", "string"))

FIGURE_NAMES = {"NumberOfVeterans": "VeteranPopulation", "ForeignBorn": "ForeignBornPopulation"}


def race_values(demographics: DataFrame) -> list[str]:
    """The census groups, sorted; they become population columns."""
    return pivot_values(demographics, "Race")


def city_demographics_wide(demographics: DataFrame, races=None) -> DataFrame:
    """One typed row per (City, State) with a population column per group.

    City figures come from the group's least row (typed, NULL least); each
    ``<Race>Population`` is the maximum of the matching counts, 0 when absent.
    One aggregation: the long rows are combined map-side.
    """
    races = race_values(demographics) if races is None else list(races)
    typed = demographics.select(
        "City", "State", "Race", text_to_int("Count").alias("Count"),
        *[(text_to_int(c) if t == "int" else text_to_float(c) if t == "float" else F.col(c))
          .alias(c) for c, t in CITY_FIGURES])
    figures = F.min(F.struct(*[c for c, _ in CITY_FIGURES])).alias("__f")
    wide = typed.groupBy("City", "State").agg(
        figures, *pivot_max("Race", "Count", races, name_of=lambda v: f"{v}Population"))
    return wide.select("City", "State",
                       *[F.col(f"__f.{c}").alias(FIGURE_NAMES.get(c, c)) for c, _ in CITY_FIGURES],
                       *[f"{v}Population" for v in races])


def state_summary(wide: DataFrame, states: DataFrame, races=None) -> DataFrame:
    """Population sums, households and household size for each listed state.

    Households per city are total population over household size, truncated
    (NULL when either is NULL or the size is 0).  Exactly one row per listed
    state code; a code without cities has NULLs; unlisted codes are absent.
    """
    if races is None:
        races = [c[: -len("Population")] for c in wide.columns
                 if c.endswith("Population") and c not in
                 ("MalePopulation", "FemalePopulation", "TotalPopulation", "VeteranPopulation",
                  "ForeignBornPopulation")]
    pops = ["MalePopulation", "FemalePopulation", "TotalPopulation", "VeteranPopulation",
            "ForeignBornPopulation", *[f"{r}Population" for r in races]]
    households = divide_as("TotalPopulation", "AverageHouseholdSize", "bigint")
    per_state = (wide.withColumn("__hh", households)
                 .groupBy(F.col("StateCode").alias("Code"))
                 .agg(F.min("State").alias("Name"),
                      *[F.sum(F.col(c).cast("bigint")).alias(c) for c in pops],
                      F.sum("__hh").alias("NumberOfHouseholds")))
    listed = F.broadcast(states.select("Code").distinct())
    out = listed.join(per_state, "Code", "left")
    avg = divide_as("TotalPopulation", "NumberOfHouseholds", "float")
    return out.select("Code", "Name", *pops, "NumberOfHouseholds",
                      avg.alias("AverageHouseholdSize"))


# ------------------------------------------------------------------ reports

def arrivals_by_state_month(fact: DataFrame) -> DataFrame:
    """Arrivals per listed state and arrival month, with the visa mix."""
    v = F.col("VisaCategory")
    return (fact.where(F.col("State").isNotNull())
            .groupBy("State", F.month("Date").alias("month"))
            .agg(F.count(F.lit(1)).alias("arrivals"),
                 F.count_if(v == "Business").alias("business"),
                 F.count_if(v == "Pleasure").alias("pleasure"),
                 F.count_if(v == "Student").alias("student")))


def arrivals_by_origin_climate(fact: DataFrame, countries: DataFrame) -> DataFrame:
    """Arrivals and mean age per residence country, with its mean temperature."""
    per = (fact.where(F.col("CountryResidence").isNotNull())
           .groupBy("CountryResidence")
           .agg(F.count(F.lit(1)).alias("arrivals"), F.avg("Age").alias("mean_age")))
    dim = countries.where(F.col("Code").isNotNull()).select(
        F.col("Code").alias("CountryResidence"), "Name", "AverageTemperature")
    return per.join(dim, "CountryResidence", "left").select(
        "CountryResidence", "Name", "arrivals", "mean_age", "AverageTemperature")


def arrivals_by_port(fact: DataFrame, port_labels: DataFrame) -> DataFrame:
    """Arrivals and mean age per port of entry, with the port's label.

    Ports are a fixed code list, so the labels (one per code, the least when a
    code is listed twice) are broadcast; unknown ports keep a NULL name.
    """
    names = port_labels.where(F.col("code").isNotNull()).groupBy(
        F.col("code").alias("Port")).agg(F.min("label").alias("PortName"))
    per = fact.groupBy("Port").agg(F.count(F.lit(1)).alias("arrivals"),
                                   F.avg("Age").alias("mean_age"))
    return per.join(F.broadcast(names), "Port", "left").select(
        "Port", "PortName", "arrivals", "mean_age")


def stay_length_by_visa(clean: DataFrame) -> DataFrame:
    """Stay statistics per (visa type, travel mode); rows without a valid stay
    still count as arrivals."""
    stay = F.datediff("DateOfDeparture", "DateOfArrival")
    valid = F.when(stay >= 0, stay)
    return (clean.groupBy("VisaType", "ModeOfTravel")
            .agg(F.count(F.lit(1)).alias("arrivals"), F.count(valid).alias("departed"),
                 F.avg(valid).alias("mean_stay"), F.max(valid).cast("int").alias("max_stay")))


def arrivals_per_capita_by_state(fact: DataFrame, states: DataFrame) -> DataFrame:
    """Arrivals per 1,000 residents for each row of the state dimension."""
    counts = fact.where(F.col("State").isNotNull()).groupBy(F.col("State").alias("Code")).agg(
        F.count(F.lit(1)).alias("__n"))
    j = states.select("Code", "Name", "TotalPopulation").join(counts, "Code", "left")
    arrivals = F.coalesce("__n", F.lit(0))
    per = F.when(F.col("TotalPopulation") != 0,
                 F.try_divide(arrivals.cast("double") * 1000,
                              F.col("TotalPopulation").cast("double")))
    return j.select("Code", "Name", arrivals.cast("bigint").alias("arrivals"),
                    F.col("TotalPopulation").cast("bigint").alias("TotalPopulation"),
                    per.alias("per_thousand"))


FOREIGN_KEYS = (
    ("Date", "date", "Date"),
    ("DateOfDeparture", "date", "Date"),
    ("State", "us_state", "Code"),
    ("CountryCitizenship", "country", "Code"),
    ("CountryResidence", "country", "Code"),
)


def check_foreign_keys(fact: DataFrame, dims: Mapping[str, DataFrame]) -> DataFrame:
    """All five declared references of the fact, one report row each, checked in
    one pass over the fact."""
    return foreign_key_reports(fact, [(col, dims[table], key, f"{col}->{table}.{key}")
                                      for col, table, key in FOREIGN_KEYS])


# ------------------------------------------------------------------ building the star

class Star:
    """The star's tables, each built on first use from the raw inputs."""

    def __init__(self, raw: Mapping[str, DataFrame]):
        self.raw = raw

    @cached_property
    def labels(self) -> DataFrame:
        return parse_value_labels(self.raw["label_lines"])

    @cached_property
    def crosswalk(self) -> DataFrame:
        return country_crosswalk(self.raw["country_codes"], self.labels,
                                 self.raw["name_overrides"])

    @cached_property
    def clean(self) -> DataFrame:
        return clean_arrivals(self.raw["arrival_records"], self.crosswalk,
                              self.raw["state_codes"])

    @cached_property
    def fact(self) -> DataFrame:
        return arrivals_fact(self.clean)

    @cached_property
    def cities(self) -> DataFrame:
        return city_temperature_means(self.raw["temperature_readings"],
                                      self.raw["country_codes"], self.raw["name_overrides"])

    @cached_property
    def countries(self) -> DataFrame:
        return country_summary(self.cities)

    @cached_property
    def wide(self) -> DataFrame:
        return city_demographics_wide(self.raw["city_demographics"])

    @cached_property
    def states(self) -> DataFrame:
        return state_summary(self.wide, self.raw["state_codes"])

    @cached_property
    def dates(self) -> DataFrame:
        arrivals = self.raw["arrival_records"].select(sas_days_to_date("arrdate").alias("Date"))
        return calendar_dates(arrivals)

    def tables(self) -> dict[str, DataFrame]:
        return {"immigration": self.fact, "date": self.dates, "us_state": self.states,
                "country": self.countries}


class _LazyTables(Mapping):
    """Tables under a root, each read on first access."""

    NAMES = ("arrival_records", "temperature_readings", "city_demographics", "airport_codes",
             "country_codes", "state_codes", "label_lines", "name_overrides")

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root, self._read = spark, root, {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self.NAMES:
            raise KeyError(name)
        if name not in self._read:
            self._read[name] = read_table(self._spark, self._root, name)
        return self._read[name]

    def __iter__(self):
        return iter(self.NAMES)

    def __len__(self) -> int:
        return len(self.NAMES)


def read_raw(spark: SparkSession, root: str) -> Mapping[str, DataFrame]:
    """The arrivals job's inputs, stored as Parquet tables under ``root``
    (each opened only when a table needs it)."""
    return _LazyTables(spark, root)


def _star(spark: SparkSession, root: str) -> Star:
    sw_session.configure(spark)
    return Star(read_raw(spark, root))


def _written(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    path = sw_session.scratch_path(spark, f"arrivals-{name}")
    loads.write_parquet(df, path)
    return scan_parquet(spark, path)


def run_parse_value_labels(spark: SparkSession, root: str) -> DataFrame:
    sw_session.configure(spark)
    return parse_value_labels(read_table(spark, root, "label_lines"))


def run_country_crosswalk(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).crosswalk


def run_clean_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).clean


def run_arrivals_fact(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, _star(spark, root).fact, "immigration")


def run_city_temperature_means(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).cities


def run_country_summary(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, _star(spark, root).countries, "country")


def run_city_demographics_wide(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).wide


def run_state_summary(spark: SparkSession, root: str) -> DataFrame:
    return _written(spark, _star(spark, root).states, "us_state")


def run_calendar_dates(spark: SparkSession, root: str) -> DataFrame:
    return _star(spark, root).dates


def run_arrivals_by_state_month(spark: SparkSession, root: str) -> DataFrame:
    return arrivals_by_state_month(_star(spark, root).fact)


def run_arrivals_by_origin_climate(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    return arrivals_by_origin_climate(star.fact, star.countries)


def run_arrivals_by_port(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    return arrivals_by_port(star.fact, parse_value_label_text(star.raw["label_lines"]))


def run_stay_length_by_visa(spark: SparkSession, root: str) -> DataFrame:
    return stay_length_by_visa(_star(spark, root).clean)


def run_arrivals_per_capita_by_state(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    return arrivals_per_capita_by_state(star.fact, star.states)


def run_check_foreign_keys(spark: SparkSession, root: str) -> DataFrame:
    star = _star(spark, root)
    return check_foreign_keys(star.fact, star.tables())


def run_check_tables_not_empty(spark: SparkSession, root: str) -> DataFrame:
    return check_not_empty(_star(spark, root).tables())


PROFILED_SOURCES = ("arrival_records", "temperature_readings", "city_demographics",
                    "airport_codes", "country_codes")


def profile_sources(raw: Mapping[str, DataFrame], names=PROFILED_SOURCES) -> DataFrame:
    """Rows, distinct rows and duplicates of each raw source (reported only)."""
    parts = [duplicate_profile(raw[n], n) for n in names]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def run_profile_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    sw_session.configure(spark)
    return profile_sources(read_raw(spark, root))


def run_normalize_column_names(spark: SparkSession, root: str) -> DataFrame:
    sw_session.configure(spark)
    return column_name_report(spark, {
        name: scan_parquet(spark, f"{root}/{name}.parquet")
        for name in ("city_demographics", "temperature_readings")})


def airport_preview(airports: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` airports with the smallest ident (binary order), all columns as text."""
    return airports.orderBy("ident").limit(n)


def run_airport_preview(spark: SparkSession, root: str) -> DataFrame:
    sw_session.configure(spark)
    return airport_preview(read_table(spark, root, "airport_codes"))


# ------------------------------------------------------------------ the arrivals job

# Separator of each delimited raw source.
SOURCE_SEPARATORS = {
    "temperature_readings": ",",
    "city_demographics": ";",
    "airport_codes": ",",
    "country_codes": "\t",
    "state_codes": "-",
}


def read_raw_files(spark: SparkSession, paths: Mapping[str, str]) -> dict[str, DataFrame]:
    """Read the raw sources from files: delimited lists with their header and
    separator, the label description as numbered lines, the override list as
    CSV, and the arrival records as Parquet (already decoded from SAS)."""
    raw = {n: scan_delimited(spark, paths[n], sep) for n, sep in SOURCE_SEPARATORS.items()}
    raw["label_lines"] = numbered_lines(spark, paths["label_lines"])
    raw["name_overrides"] = scan_delimited(spark, paths["name_overrides"], ",")
    raw["arrival_records"] = scan_parquet(spark, paths["arrival_records"])
    return raw


def run_arrivals_load(spark: SparkSession, paths: Mapping[str, str], out: str) -> DataFrame:
    """Build the star, write its four tables, the ports and the sources' profile under
    ``out`` (replacing them), then check: every table has rows and every fact state is
    in the state dimension.  Raises after the checks if either fails; returns
    ``(table_name, row_count)`` per written table."""
    sw_session.configure(spark)
    raw = read_raw_files(spark, paths)
    loads.write_parquet(profile_sources(raw), f"{out}/source_profile")
    star = Star(raw)
    for name, df in star.tables().items():
        loads.write_parquet(df, f"{out}/{name}")
    loads.write_parquet(port_dimension(raw["arrival_records"], raw["label_lines"], raw["airport_codes"]),
                        f"{out}/port")
    written = {name: scan_parquet(spark, f"{out}/{name}") for name in STAR_TABLES}
    raise_on_failure(check_not_empty(written), "arrivals tables")
    state_ref = foreign_key_report(written["immigration"], "State", written["us_state"], "Code",
                                   "State->us_state.Code")
    raise_on_failure(state_ref, "arrivals foreign key")
    return loads.count_report(spark, written)


# ------------------------------------------------------------------ DuckDB statements of the results

PARSE_VALUE_LABELS_SQL = r"""
WITH s AS (SELECT min(line_no) AS st FROM label_lines WHERE contains(line, 'i94cntyl')),
a AS (SELECT l.* FROM label_lines l, s WHERE l.line_no > s.st),
e AS (SELECT min(line_no) AS en FROM a WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') = ''),
b AS (SELECT a.* FROM a, e WHERE e.en IS NULL OR a.line_no < e.en)
SELECT regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
         string_split(line, '=')[2], '^\s+|\s+$', '', 'g'), '^;+|;+$', '', 'g'),
         '^\s+|\s+$', '', 'g'), '^''+|''+$', '', 'g'), '^\s+|\s+$', '', 'g') AS label,
       TRY_CAST(regexp_replace(string_split(line, '=')[1], '^\s+|\s+$', '', 'g') AS INTEGER) AS code
FROM b
"""

COUNTRY_CROSSWALK_SQL = r"""
WITH labels AS (""" + PARSE_VALUE_LABELS_SQL + r"""),
o AS (SELECT DISTINCT source_name, target_name FROM name_overrides WHERE list = 'country_labels'),
n AS (SELECT Country AS country, Alpha3Code AS alpha3,
             regexp_replace(regexp_replace(upper(Country), '[(\[][^)\]]*[)\]]', '', 'g'),
                            '[ \t]+$', '') AS nm FROM country_codes),
m AS (SELECT country, alpha3, coalesce(o.target_name, n.nm) AS nm
      FROM n LEFT JOIN o ON n.nm = o.source_name)
SELECT country, alpha3, labels.code AS i94_code FROM m LEFT JOIN labels ON m.nm = labels.label
"""

CLEAN_ARRIVALS_SQL = r"""
WITH cw AS (""" + COUNTRY_CROSSWALK_SQL + r"""),
c AS (SELECT i94_code, alpha3 FROM cw WHERE i94_code IS NOT NULL),
st AS (SELECT DISTINCT Code FROM state_codes)
SELECT CAST(trunc(a.cicid) AS INTEGER) AS Id, ci.alpha3 AS CountryCitizenship,
       re.alpha3 AS CountryResidence, a.i94port AS PortOfArrival,
       DATE '1960-01-01' + CAST(trunc(a.arrdate) AS INTEGER) AS DateOfArrival,
       CASE CAST(trunc(a.i94mode) AS INTEGER) WHEN 1 THEN 'Air' WHEN 2 THEN 'Sea'
            WHEN 3 THEN 'Land' WHEN 9 THEN 'Not Reported' END AS ModeOfTravel,
       st.Code AS StateOfArrival,
       DATE '1960-01-01' + CAST(trunc(a.depdate) AS INTEGER) AS DateOfDeparture,
       CAST(trunc(a.i94bir) AS INTEGER) AS Age,
       CASE CAST(trunc(a.i94visa) AS INTEGER) WHEN 1 THEN 'Business' WHEN 2 THEN 'Pleasure'
            WHEN 3 THEN 'Student' END AS VisaCategory,
       CAST(trunc(a.biryear) AS INTEGER) AS YearOfBirth, a.gender AS Gender,
       a.airline AS Airline, a.fltno AS FlightNumber, a.visatype AS VisaType
FROM arrival_records a
LEFT JOIN c ci ON ci.i94_code = CAST(trunc(a.i94cit) AS INTEGER)
LEFT JOIN c re ON re.i94_code = CAST(trunc(a.i94res) AS INTEGER)
LEFT JOIN st ON st.Code = a.i94addr
"""

ARRIVALS_FACT_SQL = r"""
SELECT Id, CountryCitizenship, CountryResidence, PortOfArrival AS Port, DateOfArrival AS Date,
       ModeOfTravel, StateOfArrival AS State, DateOfDeparture, Age, VisaCategory, YearOfBirth,
       Gender, Airline, FlightNumber, VisaType
FROM (""" + CLEAN_ARRIVALS_SQL + r""")
"""

CITY_TEMPERATURE_MEANS_SQL = r"""
WITH o AS (SELECT DISTINCT source_name, target_name FROM name_overrides
           WHERE list = 'temperature_countries'),
r AS (SELECT t.City, t.Latitude, t.Longitude, coalesce(o.target_name, t.Country) AS CountryName,
             CAST(trunc(TRY_CAST(t.AverageTemperature AS DECIMAL(38,6))) AS INTEGER) AS tt,
             TRY_CAST(t.dt AS DATE) AS d
      FROM temperature_readings t LEFT JOIN o ON t.Country = o.source_name),
k AS (SELECT r.*, cc.Alpha3Code AS code FROM r LEFT JOIN country_codes cc ON cc.Country = r.CountryName
      WHERE tt IS NOT NULL AND d >= DATE '1993-01-01'),
f AS (SELECT City, code, CountryName, Latitude, Longitude,
             row_number() OVER (PARTITION BY City ORDER BY code NULLS FIRST, CountryName NULLS FIRST,
                                Latitude NULLS FIRST, Longitude NULLS FIRST) AS rn FROM k),
m AS (SELECT City, avg(tt) AS AverageTemperature FROM k GROUP BY City)
SELECT m.City, m.AverageTemperature, f.code AS Country, f.CountryName, f.Latitude, f.Longitude
FROM m JOIN f ON m.City = f.City AND f.rn = 1
"""

COUNTRY_SUMMARY_SQL = r"""
SELECT Country AS Code, min(CountryName) AS Name, avg(AverageTemperature) AS AverageTemperature
FROM (""" + CITY_TEMPERATURE_MEANS_SQL + r""") GROUP BY Country
"""

CITY_DEMOGRAPHICS_WIDE_SQL = r"""
WITH t AS (SELECT City, State, Race, TRY_CAST(Count AS INTEGER) AS Count,
                  TRY_CAST(MedianAge AS FLOAT) AS MedianAge,
                  TRY_CAST(MalePopulation AS INTEGER) AS MalePopulation,
                  TRY_CAST(FemalePopulation AS INTEGER) AS FemalePopulation,
                  TRY_CAST(TotalPopulation AS INTEGER) AS TotalPopulation,
                  TRY_CAST(NumberOfVeterans AS INTEGER) AS VeteranPopulation,
                  TRY_CAST(ForeignBorn AS INTEGER) AS ForeignBornPopulation,
                  TRY_CAST(AverageHouseholdSize AS FLOAT) AS AverageHouseholdSize, StateCode
           FROM city_demographics),
f AS (SELECT *, row_number() OVER (PARTITION BY City, State ORDER BY MedianAge NULLS FIRST,
        MalePopulation NULLS FIRST, FemalePopulation NULLS FIRST, TotalPopulation NULLS FIRST,
        VeteranPopulation NULLS FIRST, ForeignBornPopulation NULLS FIRST,
        AverageHouseholdSize NULLS FIRST, StateCode NULLS FIRST) AS rn FROM t),
p AS (SELECT City, State,
             max(CASE WHEN Race = 'Andean' THEN Count ELSE 0 END) AS AndeanPopulation,
             max(CASE WHEN Race = 'Boreal' THEN Count ELSE 0 END) AS BorealPopulation,
             max(CASE WHEN Race = 'Coastal' THEN Count ELSE 0 END) AS CoastalPopulation,
             max(CASE WHEN Race = 'Delta' THEN Count ELSE 0 END) AS DeltaPopulation,
             max(CASE WHEN Race = 'Steppe' THEN Count ELSE 0 END) AS SteppePopulation
      FROM t GROUP BY City, State)
SELECT f.City, f.State, f.MedianAge, f.MalePopulation, f.FemalePopulation, f.TotalPopulation,
       f.VeteranPopulation, f.ForeignBornPopulation, f.AverageHouseholdSize, f.StateCode,
       p.AndeanPopulation, p.BorealPopulation, p.CoastalPopulation, p.DeltaPopulation,
       p.SteppePopulation
FROM f JOIN p ON f.City = p.City AND f.State = p.State WHERE f.rn = 1
"""

STATE_SUMMARY_SQL = r"""
WITH w AS (""" + CITY_DEMOGRAPHICS_WIDE_SQL + r"""),
h AS (SELECT *, CASE WHEN AverageHouseholdSize <> 0
                     THEN CAST(trunc(CAST(TotalPopulation AS DOUBLE) / CAST(AverageHouseholdSize AS DOUBLE)) AS BIGINT)
                END AS hh FROM w),
g AS (SELECT StateCode AS Code, min(State) AS Name,
             CAST(sum(MalePopulation) AS BIGINT) AS MalePopulation,
             CAST(sum(FemalePopulation) AS BIGINT) AS FemalePopulation,
             CAST(sum(TotalPopulation) AS BIGINT) AS TotalPopulation,
             CAST(sum(VeteranPopulation) AS BIGINT) AS VeteranPopulation,
             CAST(sum(ForeignBornPopulation) AS BIGINT) AS ForeignBornPopulation,
             CAST(sum(AndeanPopulation) AS BIGINT) AS AndeanPopulation,
             CAST(sum(BorealPopulation) AS BIGINT) AS BorealPopulation,
             CAST(sum(CoastalPopulation) AS BIGINT) AS CoastalPopulation,
             CAST(sum(DeltaPopulation) AS BIGINT) AS DeltaPopulation,
             CAST(sum(SteppePopulation) AS BIGINT) AS SteppePopulation,
             CAST(sum(hh) AS BIGINT) AS NumberOfHouseholds
      FROM h GROUP BY StateCode)
SELECT s.Code, g.Name, g.MalePopulation, g.FemalePopulation, g.TotalPopulation,
       g.VeteranPopulation, g.ForeignBornPopulation, g.AndeanPopulation, g.BorealPopulation,
       g.CoastalPopulation, g.DeltaPopulation, g.SteppePopulation, g.NumberOfHouseholds,
       CAST(CASE WHEN g.NumberOfHouseholds <> 0
                 THEN CAST(g.TotalPopulation AS DOUBLE) / g.NumberOfHouseholds END AS FLOAT)
         AS AverageHouseholdSize
FROM (SELECT DISTINCT Code FROM state_codes) s LEFT JOIN g ON s.Code = g.Code
"""

ARRIVALS_BY_STATE_MONTH_SQL = r"""
SELECT State, CAST(month(Date) AS INTEGER) AS month, count(*) AS arrivals,
       count(*) FILTER (WHERE VisaCategory = 'Business') AS business,
       count(*) FILTER (WHERE VisaCategory = 'Pleasure') AS pleasure,
       count(*) FILTER (WHERE VisaCategory = 'Student') AS student
FROM (""" + ARRIVALS_FACT_SQL + r""") WHERE State IS NOT NULL GROUP BY 1, 2
"""

ARRIVALS_BY_ORIGIN_CLIMATE_SQL = r"""
WITH f AS (""" + ARRIVALS_FACT_SQL + r"""),
c AS (""" + COUNTRY_SUMMARY_SQL + r"""),
g AS (SELECT CountryResidence, count(*) AS arrivals, avg(Age) AS mean_age FROM f
      WHERE CountryResidence IS NOT NULL GROUP BY 1)
SELECT g.CountryResidence, c.Name, g.arrivals, g.mean_age, c.AverageTemperature
FROM g LEFT JOIN c ON c.Code = g.CountryResidence
"""

PORT_LABELS_SQL = r"""
WITH s AS (SELECT min(line_no) AS st FROM label_lines WHERE contains(line, '$i94prtl')),
a AS (SELECT l.* FROM label_lines l, s WHERE l.line_no > s.st),
e AS (SELECT min(line_no) AS en FROM a WHERE regexp_replace(line, '^\s+|\s+$', '', 'g') = ''),
b AS (SELECT a.* FROM a, e WHERE e.en IS NULL OR a.line_no < e.en)
SELECT regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
         string_split(line, '=')[2], '^\s+|\s+$', '', 'g'), '^;+|;+$', '', 'g'),
         '^\s+|\s+$', '', 'g'), '^''+|''+$', '', 'g'), '^\s+|\s+$', '', 'g') AS label,
       regexp_replace(regexp_replace(regexp_replace(regexp_replace(regexp_replace(
         string_split(line, '=')[1], '^\s+|\s+$', '', 'g'), '^;+|;+$', '', 'g'),
         '^\s+|\s+$', '', 'g'), '^''+|''+$', '', 'g'), '^\s+|\s+$', '', 'g') AS code
FROM b
"""

ARRIVALS_BY_PORT_SQL = r"""
WITH f AS (""" + ARRIVALS_FACT_SQL + r"""),
n AS (SELECT code AS Port, min(label) AS PortName FROM (""" + PORT_LABELS_SQL + r""")
      WHERE code IS NOT NULL GROUP BY code)
SELECT f.Port, n.PortName, count(*) AS arrivals, avg(f.Age) AS mean_age
FROM f LEFT JOIN n ON n.Port = f.Port GROUP BY f.Port, n.PortName
"""

STAY_LENGTH_BY_VISA_SQL = r"""
WITH c AS (SELECT *, CASE WHEN DateOfDeparture - DateOfArrival >= 0
                          THEN DateOfDeparture - DateOfArrival END AS stay
           FROM (""" + CLEAN_ARRIVALS_SQL + r"""))
SELECT VisaType, ModeOfTravel, count(*) AS arrivals, count(stay) AS departed,
       avg(stay) AS mean_stay, CAST(max(stay) AS INTEGER) AS max_stay
FROM c GROUP BY 1, 2
"""

ARRIVALS_PER_CAPITA_BY_STATE_SQL = r"""
WITH s AS (""" + STATE_SUMMARY_SQL + r"""),
n AS (SELECT State, count(*) AS n FROM (""" + ARRIVALS_FACT_SQL + r""") WHERE State IS NOT NULL GROUP BY 1)
SELECT s.Code, s.Name, CAST(coalesce(n.n, 0) AS BIGINT) AS arrivals, s.TotalPopulation,
       CASE WHEN s.TotalPopulation <> 0 THEN coalesce(n.n, 0) * 1000.0 / s.TotalPopulation END
         AS per_thousand
FROM s LEFT JOIN n ON n.State = s.Code
"""

PROFILE_DUPLICATE_ROWS_SQL = r"""
SELECT 'arrival_records' AS "table", (SELECT count(*) FROM arrival_records) AS rows,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM arrival_records)) AS distinct_rows,
       (SELECT count(*) FROM arrival_records) - (SELECT count(*) FROM (SELECT DISTINCT * FROM arrival_records)) AS duplicate_rows
UNION ALL SELECT 'temperature_readings', (SELECT count(*) FROM temperature_readings),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM temperature_readings)),
       (SELECT count(*) FROM temperature_readings) - (SELECT count(*) FROM (SELECT DISTINCT * FROM temperature_readings))
UNION ALL SELECT 'city_demographics', (SELECT count(*) FROM city_demographics),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM city_demographics)),
       (SELECT count(*) FROM city_demographics) - (SELECT count(*) FROM (SELECT DISTINCT * FROM city_demographics))
UNION ALL SELECT 'airport_codes', (SELECT count(*) FROM airport_codes),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM airport_codes)),
       (SELECT count(*) FROM airport_codes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM airport_codes))
UNION ALL SELECT 'country_codes', (SELECT count(*) FROM country_codes),
       (SELECT count(*) FROM (SELECT DISTINCT * FROM country_codes)),
       (SELECT count(*) FROM country_codes) - (SELECT count(*) FROM (SELECT DISTINCT * FROM country_codes))
"""

AIRPORT_PREVIEW_SQL = r"""
SELECT * FROM airport_codes ORDER BY ident LIMIT 5
"""

CHECK_FOREIGN_KEYS_SQL = r"""
WITH f AS (""" + ARRIVALS_FACT_SQL + r"""),
d AS (SELECT CAST(d AS DATE) AS Date FROM (SELECT unnest(generate_series(
        make_date(CAST(min(year(Date)) AS BIGINT), 1, 1),
        make_date(CAST(max(year(Date)) AS BIGINT), 12, 31), INTERVAL 1 DAY)) AS d FROM f)),
s AS (""" + STATE_SUMMARY_SQL + r"""),
c AS (""" + COUNTRY_SUMMARY_SQL + r"""),
r AS (
  SELECT 'Date->date.Date' AS reference, Date AS v FROM f WHERE Date IS NOT NULL AND Date NOT IN (SELECT Date FROM d)
  UNION ALL SELECT 'DateOfDeparture->date.Date', DateOfDeparture FROM f
    WHERE DateOfDeparture IS NOT NULL AND DateOfDeparture NOT IN (SELECT Date FROM d)
  UNION ALL SELECT 'State->us_state.Code', State FROM f
    WHERE State IS NOT NULL AND State NOT IN (SELECT Code FROM s WHERE Code IS NOT NULL)
  UNION ALL SELECT 'CountryCitizenship->country.Code', CountryCitizenship FROM f
    WHERE CountryCitizenship IS NOT NULL AND CountryCitizenship NOT IN (SELECT Code FROM c WHERE Code IS NOT NULL)
  UNION ALL SELECT 'CountryResidence->country.Code', CountryResidence FROM f
    WHERE CountryResidence IS NOT NULL AND CountryResidence NOT IN (SELECT Code FROM c WHERE Code IS NOT NULL)
),
names AS (SELECT * FROM (VALUES ('Date->date.Date'), ('DateOfDeparture->date.Date'),
          ('State->us_state.Code'), ('CountryCitizenship->country.Code'),
          ('CountryResidence->country.Code')) t(reference))
SELECT names.reference, count(DISTINCT r.v) AS orphan_values, count(r.v) AS orphan_rows,
       count(r.v) = 0 AS passed
FROM names LEFT JOIN r ON r.reference = names.reference GROUP BY names.reference
"""

CALENDAR_DATES_SQL = r"""
WITH f AS (""" + ARRIVALS_FACT_SQL + r"""),
d AS (SELECT CAST(d AS DATE) AS Date FROM (SELECT unnest(generate_series(
        make_date(CAST(min(year(Date)) AS BIGINT), 1, 1),
        make_date(CAST(max(year(Date)) AS BIGINT), 12, 31), INTERVAL 1 DAY)) AS d FROM f))
SELECT Date, CAST(day(Date) AS INTEGER) AS Day, CAST(month(Date) AS INTEGER) AS Month,
       CAST(year(Date) AS INTEGER) AS Year, CAST(dayofweek(Date) + 1 AS INTEGER) AS DayOfWeek,
       CAST(weekofyear(Date) AS INTEGER) AS WeekOfYear
FROM d
"""
