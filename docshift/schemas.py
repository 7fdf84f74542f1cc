"""Declared schemas of the exported collections.

Collections are read with these schemas, never inferred, so a missing field
reads as NULL and nested pruning reaches the Parquet scan.
"""

from __future__ import annotations

_COUNTERS = (
    "STRUCT<executionCounter: MAP<STRING, INT>, "
    "issueCounter: MAP<STRING, MAP<STRING, INT>>>"
)
_ACL = "STRUCT<ownerUserId: STRING, entries: ARRAY<STRING>>"

COLLECTIONS: dict[str, str] = {
    "members": (
        "_id STRING, password STRING, email STRING, role STRING, type STRING, "
        "isExpired BOOLEAN, fullName STRING, photoId STRING, "
        "metaInfo STRUCT<lastLogin: TIMESTAMP, synchronizationDate: TIMESTAMP>"
    ),
    "projects": (
        "_id STRING, customer STRING, creationDate TIMESTAMP, "
        "users ARRAY<STRUCT<login: STRING, projectRole: STRING>>, "
        "configuration STRUCT<entryType: STRING, interruptJobTime: STRING, keepLogs: STRING, "
        "keepScreenshots: STRING, "
        "subTypes: MAP<STRING, ARRAY<STRUCT<locator: STRING, longName: STRING, "
        "shortName: STRING, hexColor: STRING>>>, "
        "analyzerConfig: STRUCT<isAutoAnalyzerEnabled: BOOLEAN, analyzerMode: STRING>, "
        "emailConfig: STRUCT<emailEnabled: BOOLEAN, `from`: STRING, "
        "emailCases: ARRAY<STRUCT<sendCase: STRING, recipients: ARRAY<STRING>, "
        "tags: ARRAY<STRING>, launchNames: ARRAY<STRING>>>>>"
    ),
    "trackers": (
        "_id STRING, _class STRING, projectRef STRING, externalSystemType STRING, "
        "externalSystemAuth STRING, accessKey STRING, username STRING, project STRING, "
        "url STRING, fields STRING"
    ),
    "launches": (
        "_id STRING, projectRef STRING, userRef STRING, name STRING, description STRING, "
        "start_time TIMESTAMP, end_time TIMESTAMP, last_modified TIMESTAMP, number BIGINT, "
        "mode STRING, status STRING, approximateDuration DOUBLE, tags ARRAY<STRING>, "
        f"statistics {_COUNTERS}"
    ),
    "launch_counters": "_id STRING, projects MAP<STRING, BIGINT>",
    "test_items": (
        "_id STRING, launchRef STRING, parent STRING, path ARRAY<STRING>, name STRING, "
        "type STRING, status STRING, itemDescription STRING, uniqueId STRING, "
        "has_childs BOOLEAN, start_time TIMESTAMP, end_time TIMESTAMP, "
        "last_modified TIMESTAMP, tags ARRAY<STRING>, "
        "parameters ARRAY<STRUCT<key: STRING, val: STRING>>, "
        f"statistics {_COUNTERS}, "
        "issue STRUCT<issueType: STRING, issueDescription: STRING, autoAnalyzed: BOOLEAN, "
        "ignoreAnalyzer: BOOLEAN, externalSystemIssues: ARRAY<STRUCT<ticketId: STRING, "
        "submitter: STRING, submitDate: BIGINT, externalSystemId: STRING, url: STRING>>>, "
        "retries ARRAY<STRUCT<_id: STRING, name: STRING, type: STRING, status: STRING, "
        "itemDescription: STRING, uniqueId: STRING, has_childs: BOOLEAN, "
        "start_time: TIMESTAMP, end_time: TIMESTAMP, last_modified: TIMESTAMP, "
        "tags: ARRAY<STRING>, parameters: ARRAY<STRUCT<key: STRING, val: STRING>>>>"
    ),
    "item_logs": (
        "_id STRING, testItemRef STRING, logTime TIMESTAMP, logMsg STRING, "
        "last_modified TIMESTAMP, level STRUCT<log_level: INT>, "
        "binary_content STRUCT<id: STRING>"
    ),
    "blob_files": (
        "_id STRING, filename STRING, contentType STRING, uploadDate TIMESTAMP, "
        "metadata STRUCT<project: STRING>, content BINARY"
    ),
    "saved_filters": (
        "_id STRING, name STRING, description STRING, projectName STRING, "
        f"acl {_ACL}, "
        "filter STRUCT<target: STRUCT<className: STRING>, "
        "filterConditions: ARRAY<STRUCT<condition: STRING, value: STRING, "
        "searchCriteria: STRING, negative: BOOLEAN>>>, "
        "selectionOptions STRUCT<orders: ARRAY<STRUCT<sortingColumnName: STRING, isAsc: BOOLEAN>>>"
    ),
    "widgets": (
        "_id STRING, name STRING, description STRING, projectName STRING, "
        f"applyingFilterId STRING, acl {_ACL}, "
        "contentOptions STRUCT<gadgetType: STRING, itemsCount: INT, "
        "contentFields: ARRAY<STRING>, widgetOptions: MAP<STRING, ARRAY<STRING>>>"
    ),
    "dashboards": (
        "_id STRING, name STRING, description STRING, projectName STRING, "
        f"creationDate TIMESTAMP, acl {_ACL}, "
        "widgets ARRAY<STRUCT<widgetId: STRING, widgetSize: ARRAY<INT>, "
        "widgetPosition: ARRAY<INT>>>"
    ),
    "preferences": (
        "_id STRING, projectRef STRING, userRef STRING, "
        "launchTabs STRUCT<filters: ARRAY<STRING>>"
    ),
    "oauth_access_token": (
        "_id STRING, token BINARY, authenticationId STRING, userName STRING, clientId STRING, "
        "authentication BINARY, refreshToken STRING"
    ),
    "server_settings": (
        "_id STRING, instanceId STRING, analyticsDetails STRUCT<`all`: STRUCT<enabled: BOOLEAN>>, "
        "serverEmailDetails STRUCT<enabled: BOOLEAN, host: STRING, port: INT, protocol: STRING, "
        "authEnabled: BOOLEAN, starTlsEnabled: BOOLEAN, sslEnabled: BOOLEAN, username: STRING, "
        "password: STRING, `from`: STRING>, "
        "oAuth2LoginDetails STRUCT<github: STRUCT<clientId: STRING, clientSecret: STRING, "
        "clientAuthenticationScheme: STRING, grantType: STRING, userAuthorizationUri: STRING, "
        "accessTokenUri: STRING, scope: ARRAY<STRING>>>, "
        "samlProviderDetails MAP<STRING, STRUCT<idpName: STRING, idpMetadata: STRING, "
        "idpNameId: STRING, idpAlias: STRING, idpUrl: STRING, firstNameAttributeId: STRING, "
        "lastNameAttributeId: STRING, emailAttributeId: STRING, enabled: BOOLEAN>>"
    ),
    "auth_config": (
        "_id STRING, "
        "ldap STRUCT<enabled: BOOLEAN, url: STRING, baseDn: STRING, userDnPattern: STRING, "
        "userSearchFilter: STRING, groupSearchBase: STRING, groupSearchFilter: STRING, "
        "passwordAttribute: STRING, managerDn: STRING, managerPassword: STRING, "
        "passwordEncoderType: STRING, "
        "synchronizationAttributes: STRUCT<email: STRING, fullName: STRING, photo: STRING>>, "
        "activeDirectory STRUCT<enabled: BOOLEAN, url: STRING, baseDn: STRING, domain: STRING, "
        "synchronizationAttributes: STRUCT<email: STRING, fullName: STRING, photo: STRING>>"
    ),
}
