"""Instance-wide settings: login tokens, server settings, login providers and directories.

These collections are small (usually one settings document per instance)
but are handled with the same DataFrame operators as the run data, so a
deployment with many tokens -- or one automation account that owns most of
them -- migrates the same way.  Each function returns the target tables it
produces, keyed by table name.

Integrations of every kind (e-mail server, LDAP, Active Directory, bug
trackers) share one ``integration`` id space; the ``first_id`` arguments let
the caller place each group after the previous one; ``source_id`` names the
settings document that an integration comes from.  The ``type`` column is
text that the loader resolves against the target's integration types: the
seeded type id for e-mail and directory integrations, and the type name for
bug trackers.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from docshift.functions.columns import compose_label
from docshift.operators.ids import assign_ids
from docshift.operators.joins import resolve_optional
from docshift.plans.trackers import DEFAULT_CREATOR, INTEGRATION_COLUMNS
from docshift.seeds import (
    EMAIL_INTEGRATION_TYPE,
    GITHUB_REDIRECT_URI_TEMPLATE,
    GITHUB_REGISTRATION,
    GITHUB_USER_INFO_URI,
    GITHUB_USER_NAME_ATTRIBUTE,
    LDAP_INTEGRATION_TYPE,
)

TOKEN_COLUMNS = [
    "token_id", "token", "authentication_id", "username", "user_id", "client_id",
    "authentication", "refresh_token",
]
OAUTH_REGISTRATION_COLUMNS = [
    "id", "client_id", "client_secret", "client_auth_method", "auth_grant_type",
    "redirect_uri_template", "authorization_uri", "token_uri", "user_info_endpoint_uri",
    "user_info_endpoint_name_attr", "jwk_set_uri", "client_name",
]
SAML_COLUMNS = [
    "idp_name", "idp_metadata_url", "idp_name_id", "idp_alias", "idp_url",
    "full_name_attribute_id", "first_name_attribute_id", "last_name_attribute_id",
    "email_attribute_id", "enabled",
]
SYNC_ATTRIBUTE_COLUMNS = ["id", "email", "full_name", "photo"]
LDAP_CONFIG_COLUMNS = [
    "id", "url", "base_dn", "sync_attributes_id", "user_dn_pattern", "user_search_filter",
    "group_search_base", "group_search_filter", "password_attributes", "manager_dn",
    "manager_password", "passwordencodertype",
]
AD_CONFIG_COLUMNS = ["id", "url", "base_dn", "sync_attributes_id", "domain"]


def document_field(df: DataFrame, column: str, field: str, dtype: str) -> Column:
    """``column.field`` as ``dtype``, for a struct or for an open ``map<string, variant>`` document.

    A field the document does not have reads as NULL.
    """
    kind = df.schema[column].dataType
    if isinstance(kind, T.MapType):
        value = F.try_element_at(F.col(column), F.lit(field))
        if isinstance(kind.valueType, T.VariantType):
            return F.try_variant_get(value, "$", dtype)
        return value.cast(dtype)
    if isinstance(kind, T.StructType) and field in kind.fieldNames():
        return F.col(column)[field].cast(dtype)
    return F.lit(None).cast(dtype)


# ---- login tokens -----------------------------------------------------------


def migrate_tokens(tokens: DataFrame, user_ids: DataFrame) -> DataFrame:
    """Every stored login token, linked to the migrated user it names.

    ``user_id`` is NULL when the named user was not migrated; the token is
    still copied.  Token values are copied as they are.  ``user_ids`` is
    ``(login, user_id)``; one account may own most tokens, so the lookup
    goes through the skew-aware join.
    """
    renamed = tokens.select(
        F.col("_id").alias("token_id"), "token", F.col("authenticationId").alias("authentication_id"),
        F.col("userName").alias("username"), F.col("clientId").alias("client_id"), "authentication",
        F.col("refreshToken").alias("refresh_token"),
    )
    return resolve_optional(renamed, "username", user_ids, "login", {"user_id": "user_id"}).select(
        *TOKEN_COLUMNS
    )


# ---- server settings ---------------------------------------------------------


def server_settings(settings: DataFrame, first_integration_id: int = 1) -> dict[str, DataFrame]:
    """``server_settings`` key/value rows and the ``email server`` integration.

    Each settings document gives ``server.analytics.all`` (its analytics
    flag) and ``server.details.instance`` (its instance id); a missing
    section gives a NULL value.  A document with mail details also gives an
    integration of the e-mail type whose params are ``{"params": details}``,
    enabled as the details say, created by the mail user name.
    """
    analytics = F.col("analyticsDetails")["all"]["enabled"].cast("string")
    pairs = F.array(
        F.struct(F.lit("server.analytics.all").alias("key"), analytics.alias("value")),
        F.struct(F.lit("server.details.instance").alias("key"), F.col("instanceId").alias("value")),
    )
    kv = settings.select(F.inline(pairs))

    mail = settings.filter(F.col("serverEmailDetails").isNotNull())
    email = mail.select(
        "_id",
        F.lit("email server").alias("name"),
        F.lit(str(EMAIL_INTEGRATION_TYPE)).alias("type"),
        document_field(mail, "serverEmailDetails", "enabled", "boolean").alias("enabled"),
        F.to_json(F.struct(F.col("serverEmailDetails").alias("params"))).alias("params"),
        document_field(mail, "serverEmailDetails", "username", "string").alias("creator"),
        F.lit(None).cast("bigint").alias("project_id"),
    )
    integration = assign_ids(email, ["_id"], start=first_integration_id).select(
        *INTEGRATION_COLUMNS, F.col("_id").alias("source_id")
    )
    return {"server_settings": kv, "integration": integration}


# ---- OAuth and SAML login providers ---------------------------------------------


def login_providers(settings: DataFrame) -> dict[str, DataFrame]:
    """GitHub OAuth registration with its scopes, and one row per SAML identity provider.

    Only the ``github`` OAuth provider is migrated.  The SAML full-name
    attribute is the first and last name attributes joined by a space, a
    missing part written as ``null``.  A missing scope list or provider map
    gives no rows.
    """
    github = settings.select(F.col("oAuth2LoginDetails")["github"].alias("g")).filter(F.col("g").isNotNull())
    registration = github.select(
        F.lit(GITHUB_REGISTRATION).alias("id"),
        F.col("g.clientId").alias("client_id"),
        F.col("g.clientSecret").alias("client_secret"),
        F.col("g.clientAuthenticationScheme").alias("client_auth_method"),
        F.col("g.grantType").alias("auth_grant_type"),
        F.lit(GITHUB_REDIRECT_URI_TEMPLATE).alias("redirect_uri_template"),
        F.col("g.userAuthorizationUri").alias("authorization_uri"),
        F.col("g.accessTokenUri").alias("token_uri"),
        F.lit(GITHUB_USER_INFO_URI).alias("user_info_endpoint_uri"),
        F.lit(GITHUB_USER_NAME_ATTRIBUTE).alias("user_info_endpoint_name_attr"),
        F.lit(None).cast("string").alias("jwk_set_uri"),
        F.lit(GITHUB_REGISTRATION).alias("client_name"),
    )
    scopes = github.select(
        F.lit(GITHUB_REGISTRATION).alias("oauth_registration_fk"),
        F.explode(F.coalesce(F.col("g.scope"), F.array().cast("array<string>"))).alias("scope"),
    )

    providers = settings.select(
        F.explode(
            F.coalesce(
                F.col("samlProviderDetails"),
                F.create_map().cast(settings.schema["samlProviderDetails"].dataType),
            )
        ).alias("__name", "p")
    )

    saml = providers.select(
        F.col("p.idpName").alias("idp_name"),
        F.col("p.idpMetadata").alias("idp_metadata_url"),
        F.col("p.idpNameId").alias("idp_name_id"),
        F.col("p.idpAlias").alias("idp_alias"),
        F.col("p.idpUrl").alias("idp_url"),
        compose_label("%s %s", "p.firstNameAttributeId", "p.lastNameAttributeId").alias("full_name_attribute_id"),
        F.col("p.firstNameAttributeId").alias("first_name_attribute_id"),
        F.col("p.lastNameAttributeId").alias("last_name_attribute_id"),
        F.col("p.emailAttributeId").alias("email_attribute_id"),
        F.col("p.enabled").alias("enabled"),
    )
    return {
        "oauth_registration": registration,
        "oauth_registration_scope": scopes,
        "saml_provider_details": saml,
    }


# ---- LDAP and Active Directory -------------------------------------------------


def directory_configs(
    auth: DataFrame, first_integration_id: int = 1, first_sync_id: int = 1
) -> dict[str, DataFrame]:
    """Directory logins: integrations, synchronisation attributes and configuration rows.

    For each settings document, a present ``ldap`` section gives an
    integration named ``ldap`` and a present ``activeDirectory`` section one
    named ``ad`` (LDAP first), of the directory type, created by
    ``mongodb``, with NULL params.  Each section's synchronisation
    attributes, when present, get a row in one id space shared by both kinds.
    The configuration row reuses its integration's id.
    """
    sections = auth.select(
        "_id",
        F.inline(
            F.array(
                F.struct(
                    F.lit(0).alias("__order"), F.lit("ldap").alias("name"),
                    F.col("ldap").isNotNull().alias("__present"),
                    F.col("ldap.enabled").alias("enabled"),
                    F.col("ldap.synchronizationAttributes").alias("__sync"),
                ),
                F.struct(
                    F.lit(1).alias("__order"), F.lit("ad").alias("name"),
                    F.col("activeDirectory").isNotNull().alias("__present"),
                    F.col("activeDirectory.enabled").alias("enabled"),
                    F.col("activeDirectory.synchronizationAttributes").alias("__sync"),
                ),
            )
        ),
    ).filter("__present")

    integrations = assign_ids(
        sections.select(
            "_id", "__order", "name",
            F.lit(str(LDAP_INTEGRATION_TYPE)).alias("type"),
            "enabled",
            F.lit(None).cast("string").alias("params"),
            F.lit(DEFAULT_CREATOR).alias("creator"),
            F.lit(None).cast("bigint").alias("project_id"),
        ),
        ["_id", "__order"],
        start=first_integration_id,
    )
    sync = assign_ids(
        sections.filter(F.col("__sync").isNotNull()).select(
            "_id", "__order",
            F.col("__sync.email").alias("email"),
            F.col("__sync.fullName").alias("full_name"),
            F.col("__sync.photo").alias("photo"),
        ),
        ["_id", "__order"],
        start=first_sync_id,
    )

    keyed = integrations.select("_id", "__order", "id").join(
        sync.select("_id", "__order", F.col("id").alias("sync_attributes_id")), ["_id", "__order"], "left"
    )
    ldap = keyed.filter(F.col("__order") == 0).join(auth.select("_id", "ldap"), "_id").select(
        "id",
        F.col("ldap.url").alias("url"),
        F.col("ldap.baseDn").alias("base_dn"),
        "sync_attributes_id",
        F.col("ldap.userDnPattern").alias("user_dn_pattern"),
        F.col("ldap.userSearchFilter").alias("user_search_filter"),
        F.col("ldap.groupSearchBase").alias("group_search_base"),
        F.col("ldap.groupSearchFilter").alias("group_search_filter"),
        F.col("ldap.passwordAttribute").alias("password_attributes"),
        F.col("ldap.managerDn").alias("manager_dn"),
        F.col("ldap.managerPassword").alias("manager_password"),
        F.col("ldap.passwordEncoderType").alias("passwordencodertype"),
    )
    ad = keyed.filter(F.col("__order") == 1).join(auth.select("_id", "activeDirectory"), "_id").select(
        "id",
        F.col("activeDirectory.url").alias("url"),
        F.col("activeDirectory.baseDn").alias("base_dn"),
        "sync_attributes_id",
        F.col("activeDirectory.domain").alias("domain"),
    )
    return {
        "integration": integrations.select(*INTEGRATION_COLUMNS, F.col("_id").alias("source_id")),
        "ldap_synchronization_attributes": sync.select(*SYNC_ATTRIBUTE_COLUMNS),
        "ldap_config": ldap,
        "active_directory_config": ad,
    }
