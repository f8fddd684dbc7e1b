"""Audit configuration: thresholds, keyword lists and the exact output texts.

Every threshold is compared with a strict ``>`` (or ``<`` for the cap), as the
business rules are written. Keyword lists are matched as plain, case-folded
substrings with no word boundaries.
"""

from __future__ import annotations

from dataclasses import dataclass

# Cell values that a spreadsheet-style reader treats as missing, matched exactly
# and untrimmed (pandas' default ``na_values``).
MISSING_VALUE_TOKENS: tuple[str, ...] = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Audit remarks, exactly as they must appear in the output.
R_MONTH = "Task pertaining to previous or next month will not be paid"
R_AMPM = "Please rectify the AM/PM Error"
R_NOSHOW = "No show > 20 min - Disapproved for payment"
R_ADMIN = "Student task booked in admin profile. Please rectify"
R_BLANK = "Blank entry - Please delete"
R_DUMMY = "Dummy entry - Disapproved for payment"
R_TOTAL = "Rectify the total time entered for this student"
R_NORESP = "Rectify the minutes entered for no response"
R_ADJUST = "Please adjust the entry label as per SOP"
R_RELABEL = "Rectify the entry label as per SOP"
R_REPORT = "Reporting needs to be in Admin Profile"
R_DAILY = "Part Time Mentor spent more than 8 hours on the students on this day. Please review"

# Category and billing values.
ADMIN_PROFILE = "Administrative Profile"
EXEMPT_PROFILE_SUFFIX = " - Administrative Profile"
BILLABLE = "Billable"
NON_BILLABLE = "Non Billable"
CAT_ADMIN = "Administrative Task"
CAT_NO_SHOW = "No Show"
CAT_STUDENT_TASK = "Student Task"
CAT_SESSION = "Student Session"
CAT_WHATSAPP = "Whatsapp Communication"
PART_TIME = "Part Time"


@dataclass(frozen=True)
class AuditConfig:
    """Parameters of the audit and report rules.

    The defaults are the values the monthly process uses. Exempt staff come
    from the ``exempt_staff`` table rather than from configuration, so that
    no personal names live in code.
    """

    # Keywords (lower case) that mark a label as booked to another month.
    other_months: tuple[str, ...] = ("april", "may", "july")
    # Substrings (lower case) of a strict no-show label; such rows become non-billable.
    no_show_words: tuple[str, ...] = ("no show", "ns1", "ns2", "ns3", "ns 1", "ns 2", "ns 3")
    # A label equal to this (lower case) is a no-show for categories and counts, but stays billable.
    missed_meeting: str = "missed meeting"
    # Label substrings (lower case) that name a student ID inside an admin profile.
    student_id_words: tuple[str, ...] = ("ps2", "ps3", "ps4", "ps5")
    # Label substrings (lower case) of a one-to-one session.
    session_words: tuple[str, ...] = ("1:1", "1 to 1", "1-1", "1 on 1", "session")
    # Label substrings (lower case) of student tasks booked where they should not be.
    student_task_words: tuple[str, ...] = ("student task", "student comm")
    additional_hours_word: str = "additional hour"
    timesheet_word: str = "timesheet"
    placeholder_word: str = "(date)"
    no_response_word: str = "no response"
    whatsapp_word: str = "whatsapp"
    report_word: str = "report"
    report_label: str = "mpr"
    student_task_label: str = "student task"
    student_comm_word: str = "student comm"
    max_entry_hours: float = 12.0
    max_no_show_minutes: int = 20
    max_student_hours: float = 3.5
    max_no_show_label_chars: int = 15
    max_daily_hours: float = 8.0
    max_no_shows: int = 2
    hours_per_student: float = 2.5


DEFAULT_CONFIG = AuditConfig()
