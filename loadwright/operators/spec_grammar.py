"""Job spec constants shared by job execution and spec analysis."""

DEFAULT_PROCESS_ID = "1"
# A step whose source or target is missing or fully matches this pattern ends the job.
DISABLED_PATTERN = "(?:[Nn][Uu][Ll][Ll])?"
# A step's statement lists, run before and after its load.
PHASES = ("pre", "post")
# The members of a well-formed field and their JSON types, in the order of ``Field``'s attributes.
FIELD_MEMBERS = {
    "id": str,
    "targetField": str,
    "type": str,
    "autoIncr": bool,
    "isPk": bool,
}
# The parameter that holds the format pattern for a step's date parameters.
DATE_FORMAT_PARAMETER = "format"

# Database families, detected by substring match on the JDBC class name. The first match is used.
FAMILIES = ("mysql", "postgre", "oracle")
OTHER_FAMILY = "other"
# The family that uses database-qualified table names, and the one whose steps replace rather than append.
QUALIFIED_NAME_FAMILY = "mysql"
REPLACING_FAMILY = "postgre"
