"""Fixed dictionaries of the target schema.

These values must equal what the target application expects, so they are
stated here as plain data, in their natural order.
"""

from __future__ import annotations

# Seeded counter fields of the target's statistics_field table: (id, name).
STATISTICS_FIELDS: list[tuple[int, str]] = [
    (1, "total"),
    (2, "passed"),
    (3, "skipped"),
    (4, "failed"),
    (5, "statistics$defects$automation_bug$total"),
    (6, "statistics$defects$automation_bug$ab001"),
    (7, "statistics$defects$product_bug$total"),
    (8, "statistics$defects$product_bug$pb001"),
    (9, "statistics$defects$system_issue$total"),
    (10, "statistics$defects$system_issue$si001"),
    (11, "statistics$defects$to_investigate$total"),
    (12, "statistics$defects$to_investigate$ti001"),
    (13, "statistics$defects$no_defect$total"),
    (14, "statistics$defects$no_defect$nd001"),
]

# Execution counter keys of the source documents and their seeded field ids.
EXECUTION_FIELDS: dict[str, int] = {"total": 1, "passed": 2, "skipped": 3, "failed": 4}

# Defect counter groups: camel-case source key -> snake-case target group.
DEFECT_GROUPS: dict[str, str] = {
    "automationBug": "automation_bug",
    "productBug": "product_bug",
    "systemIssue": "system_issue",
    "toInvestigate": "to_investigate",
    "noDefect": "no_defect",
}

# Issue groups of the target: source subTypes key -> issue_group_id.
ISSUE_GROUPS: dict[str, int] = {
    "TO_INVESTIGATE": 1,
    "AUTOMATION_BUG": 2,
    "PRODUCT_BUG": 3,
    "NO_DEFECT": 4,
    "SYSTEM_ISSUE": 5,
}

# Built-in issue types of the target: lower-case locator -> issue_type id.
ISSUE_TYPES: dict[str, int] = {"ti001": 1, "ab001": 2, "pb001": 3, "nd001": 4, "si001": 5}

# Project attributes copied from the project document:
# attribute id -> (path in the configuration, default text).
PROJECT_ATTRIBUTES_READ: dict[int, tuple[str, str | None]] = {
    1: ("interruptJobTime", "1 day"),
    3: ("keepLogs", "3 months"),
    4: ("keepScreenshots", "2 weeks"),
    10: ("analyzerConfig.isAutoAnalyzerEnabled", "false"),
    11: ("analyzerConfig.analyzerMode", "LAUNCH_NAME"),
    12: ("emailConfig.emailEnabled", "false"),
    13: ("emailConfig.from", None),
}

# Project attributes with the same value for every project: attribute id -> value.
PROJECT_ATTRIBUTES_CONSTANT: dict[int, str] = {
    2: "3 months",
    5: "1",
    6: "1",
    7: "95",
    8: "4",
    9: "false",
    14: "false",
}

# Saved-filter field names renamed for the target (others pass through).
FILTER_FIELDS: dict[str, str] = {
    "start_time": "startTime",
    "end_time": "endTime",
    "tags": "attributeValue",
}

# Widget content field names renamed for the target (others pass through).
CONTENT_FIELDS: dict[str, str] = {
    "tags": "attributes",
    "start_time": "startTime",
    "end_time": "endTime",
    "last_modified": "lastModified",
}

# Widget types known to the target: source gadgetType -> target widget_type.
WIDGET_TYPES: dict[str, str] = {
    "old_line_chart": "oldLineChart",
    "investigated_trend": "investigatedTrend",
    "launch_statistics": "launchStatistics",
    "statistic_trend": "statisticTrend",
    "cases_trend": "casesTrend",
    "not_passed": "notPassed",
    "overall_statistics": "overallStatistics",
    "unique_bug_table": "uniqueBugTable",
    "bug_trend": "bugTrend",
    "launches_table": "launchesTable",
    "activity_stream": "activityStream",
    "launches_comparison_chart": "launchesComparisonChart",
    "launches_duration_chart": "launchesDurationChart",
    "most_failed_test_cases": "topTestCases",
    "flaky_test_cases": "topTestCases",
    "passing_rate_summary": "passingRateSummary",
    "passing_rate_per_launch": "passingRatePerLaunch",
    "product_status": "productStatus",
    "cumulative": "cumulative",
    "most_time_consuming": "mostTimeConsuming",
}

# Activity-stream action names known to the target (unknown ones become null).
ACTIVITY_ACTIONS: dict[str, str] = {
    "filterName": "launchNameFilter",
    "start_launch": "startLaunch",
    "finish_launch": "finishLaunch",
    "delete_launch": "deleteLaunch",
    "post_issue": "postIssue",
    "link_issue": "linkIssue",
    "unlink_issue": "unlinkIssue",
    "create_user": "createUser",
    "create_dashboard": "createDashboard",
    "update_dashboard": "updateDashboard",
    "delete_dashboard": "deleteDashboard",
    "create_widget": "createWidget",
    "update_widget": "updateWidget",
    "delete_widget": "deleteWidget",
    "create_filter": "createFilter",
    "update_filter": "updateFilter",
    "delete_filter": "deleteFilter",
    "create_bts": "createIntegration",
    "update_bts": "updateIntegration",
    "delete_bts": "deleteIntegration",
    "update_project": "updateProject",
    "update_analyzer": "updateAnalyzer",
    "generate_index": "generateIndex",
    "delete_index": "deleteIndex",
    "create_defect": "createDefect",
    "update_defect": "updateDefect",
    "delete_defect": "deleteDefect",
    "start_import": "startImport",
    "finish_import": "finishImport",
}

# Tracker types migrated as integrations: source externalSystemType -> integration type.
TRACKER_TYPES: dict[str, str] = {"JIRA": "jira", "RALLY": "rally"}

# Integration type ids of the target's seeded integration types: directory
# logins (LDAP and Active Directory) and the e-mail server.
LDAP_INTEGRATION_TYPE = 1
EMAIL_INTEGRATION_TYPE = 2

# Fixed parts of the GitHub OAuth registration the target expects.
GITHUB_REGISTRATION = "github"
GITHUB_REDIRECT_URI_TEMPLATE = "{baseUrl}/{action}/oauth2/code/{registrationId}"
GITHUB_USER_INFO_URI = "https://api.github.com/user"
GITHUB_USER_NAME_ATTRIBUTE = "id"

# Level given to a log line without one.
DEFAULT_LOG_LEVEL = 30000

# Access-control masks and the roles that get full rights.
MASK_FULL = 16
MASK_READ = 1
MANAGER_ROLE = "PROJECT_MANAGER"
ADMIN_ROLE = "ADMINISTRATOR"

# Default retention cutoff of every job (UTC midnight of this day).
DEFAULT_CUTOFF = "2019-03-30"

# Thumbnail sizes (width, height): attachments and user avatars.
ATTACHMENT_THUMBNAIL = (100, 55)
AVATAR_THUMBNAIL = (40, 50)

# Object-store bucket for paths without a project folder, and the project bucket prefix.
DEFAULT_BUCKET = "rp-bucket"
PROJECT_BUCKET_PREFIX = "prj-"

# Members of the target's enumerated columns, used as the default allowed
# sets when checking source values before a load.
LAUNCH_MODES = ["DEFAULT", "DEBUG"]
RUN_STATUSES = [
    "IN_PROGRESS", "PASSED", "FAILED", "STOPPED", "SKIPPED", "INTERRUPTED", "RESETED", "CANCELLED",
    "INFO", "WARN",
]
ITEM_TYPES = [
    "SUITE", "STORY", "TEST", "SCENARIO", "STEP", "BEFORE_CLASS", "BEFORE_GROUPS", "BEFORE_METHOD",
    "BEFORE_SUITE", "BEFORE_TEST", "AFTER_CLASS", "AFTER_GROUPS", "AFTER_METHOD", "AFTER_SUITE",
    "AFTER_TEST",
]
PROJECT_ROLES = ["OPERATOR", "CUSTOMER", "MEMBER", "PROJECT_MANAGER"]
FILTER_CONDITIONS = [
    "eq", "ne", "cnt", "!cnt", "ex", "!ex", "in", "!in", "has", "!has", "gt", "gte", "lt", "lte", "btw",
]
