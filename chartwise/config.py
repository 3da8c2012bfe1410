"""Site parameters shared by the reports.

Codes and names here are the values the source systems use; they are
parameters of the plans, collected in one place so a site can override them.
"""

from __future__ import annotations

# Reporting run time used when a caller gives none.  Every window, validity
# test and look-back is computed from the run time, never from the clock, so
# a run can be repeated exactly.  The session setting ``chartwise.as_of``
# overrides it.
DEFAULT_AS_OF = "2026-06-15 08:30:00"

# Result status codes of accepted event versions: authenticated (25) and
# modified (34, 35).
ACCEPTED_STATUSES = (25, 34, 35)

# Patient record number: alias type, issuing pool.
MRN_ALIAS_TYPE = 10
MRN_POOL = 3110551

# Visit serial number alias type.
CSN_ALIAS_TYPE = 1077

# Surname key prefix of test patients.
TEST_PATIENT_PREFIX = "SYSTEMTEST"

# Staff directory linking: alias context, the issuer of clinical-system usernames and that of the directory's own.
USERNAME_CONTEXT = "USERNAME"
CLINICAL_ISSUER = "EHR_MAIN"
DIRECTORY_ISSUER = "DIRECTORY"

# Crosswalk files kept by hand for each conversion.
EXAM_MAP = "exam_map.csv"
OPTICAL_RX_MAP = "optical_rx_map.csv"
FORMS_MAP = "forms_map.csv"
CROSSWALK_FILES = (EXAM_MAP, OPTICAL_RX_MAP, FORMS_MAP)

# Look-back windows in days.
EXAM_DAYS = 30
PRESCRIPTION_DAYS = 30
FORMS_DAYS = 365
PIVOT_INPUT_DAYS = 10

# Staff reports: idle cutoff in months, role family, phone prefix, row caps.
IDLE_MONTHS = 9
ROLE_PREFIX = "CONNECT"
EXTENSION_PREFIX = "555"
NEVER_ACTIVE_LIMIT = 2000
ASSIGNMENT_LIMIT = 100
