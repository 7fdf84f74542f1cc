"""Tokens, server settings, login providers and directory configurations on rows built here.

All values below (tokens, secrets, host names) are made up for the tests.
"""

import json
import os
from collections import Counter

import pyarrow.parquet as pq
import pytest

from docshift import jobs
from docshift.plans import settings as plans
from docshift.schemas import COLLECTIONS


def _frame(spark, name, rows):
    return spark.createDataFrame(rows, COLLECTIONS[name])


def test_tokens_keep_unknown_users_with_null_id(spark):
    tokens = _frame(spark, "oauth_access_token", [
        ("t1", b"\x01", "a1", "alice", "ui", b"\x02", "r1"),
        ("t2", b"\x03", "a2", "ghost", "api", None, None),
        ("t3", None, None, None, None, None, None),
        ("t4", b"\x04", "a4", "alice", "api", b"\x05", "r4"),
    ])
    users = spark.createDataFrame([("alice", 7), ("bob", 8)], "login string, user_id long")
    out = plans.migrate_tokens(tokens, users)
    assert out.columns == plans.TOKEN_COLUMNS
    got = {r.token_id: r.user_id for r in out.collect()}
    assert got == {"t1": 7, "t2": None, "t3": None, "t4": 7}
    row = out.filter("token_id = 't1'").first()
    assert (bytes(row.token), row.authentication_id, row.client_id, bytes(row.authentication), row.refresh_token) == (
        b"\x01", "a1", "ui", b"\x02", "r1"
    )


def test_server_settings_rows_and_email_integration(spark):
    mail = (True, "smtp.example.test", 25, "smtp", True, False, False, "mailer", "pw", "rp@example.test")
    rows = [
        ("s1", "inst-1", ((True,),), mail, None, None),
        ("s2", None, None, None, None, None),
    ]
    tables = plans.server_settings(_frame(spark, "server_settings", rows), first_integration_id=5)
    kv = Counter((r.key, r.value) for r in tables["server_settings"].collect())
    assert kv == Counter([
        ("server.analytics.all", "true"), ("server.details.instance", "inst-1"),
        ("server.analytics.all", None), ("server.details.instance", None),
    ])
    integration = tables["integration"].collect()
    assert len(integration) == 1
    row = integration[0]
    assert (row.id, row.name, row.type, row.enabled, row.creator, row.project_id) == (
        5, "email server", "2", True, "mailer", None
    )
    params = json.loads(row.params)["params"]
    assert params["host"] == "smtp.example.test" and params["port"] == 25


def test_email_details_as_open_document(spark):
    settings = spark.sql(
        "SELECT 's1' AS _id, map('enabled', parse_json('false'), 'username', parse_json('\"ops\"'),"
        " 'extra', parse_json('{\"a\": 1}')) AS serverEmailDetails,"
        " named_struct('all', named_struct('enabled', false)) AS analyticsDetails, 'i' AS instanceId"
    )
    row = plans.server_settings(settings)["integration"].first()
    assert (row.id, row.enabled, row.creator) == (1, False, "ops")
    assert json.loads(row.params)["params"]["extra"] == {"a": 1}


def test_login_providers(spark):
    github = ("cid", "secret", "form", "authorization_code", "https://gh.example.test/auth",
              "https://gh.example.test/token", ["user", "read:org", "user"])
    saml = {
        "okta": ("Okta", "https://idp.example.test/meta", "email", "okta", "https://idp.example.test",
                 "given", "family", "mail", True),
        "half": ("Half", None, None, None, None, "given", None, None, False),
    }
    rows = [
        ("s1", "i", None, None, (github,), saml),
        ("s2", "j", None, None, (None,), None),
        ("s3", "k", None, None, None, {}),
    ]
    tables = plans.login_providers(_frame(spark, "server_settings", rows))
    reg = tables["oauth_registration"].collect()
    assert len(reg) == 1 and tables["oauth_registration"].columns == plans.OAUTH_REGISTRATION_COLUMNS
    r = reg[0]
    assert (r.id, r.client_id, r.client_secret, r.client_auth_method, r.auth_grant_type) == (
        "github", "cid", "secret", "form", "authorization_code"
    )
    assert r.redirect_uri_template == "{baseUrl}/{action}/oauth2/code/{registrationId}"
    assert (r.user_info_endpoint_uri, r.user_info_endpoint_name_attr, r.jwk_set_uri, r.client_name) == (
        "https://api.github.com/user", "id", None, "github"
    )
    scopes = sorted(tuple(x) for x in tables["oauth_registration_scope"].collect())
    assert scopes == [("github", "read:org"), ("github", "user"), ("github", "user")]
    providers = {p.idp_name: p for p in tables["saml_provider_details"].collect()}
    assert set(providers) == {"Okta", "Half"}
    assert providers["Okta"].full_name_attribute_id == "given family"
    assert providers["Half"].full_name_attribute_id == "given null"
    assert providers["Okta"].idp_metadata_url == "https://idp.example.test/meta"


def test_directory_configs(spark):
    sync = ("mail", "cn", "jpegPhoto")
    ldap = (True, "ldap://dir.example.test", "dc=example", "uid={0}", "(uid={0})", "ou=groups",
            "(member={0})", "userPassword", "cn=admin", "pw", "SHA", sync)
    ad = (False, "ldap://ad.example.test", "dc=corp", "corp.example.test", None)
    rows = [
        ("a1", ldap, ad),
        ("a2", None, ad),
        ("a3", None, None),
    ]
    tables = plans.directory_configs(_frame(spark, "auth_config", rows), first_integration_id=3, first_sync_id=1)
    integ = sorted((r.id, r.name, r.type, r.enabled, r.params, r.creator) for r in tables["integration"].collect())
    assert integ == [
        (3, "ldap", "1", True, None, "mongodb"),
        (4, "ad", "1", False, None, "mongodb"),
        (5, "ad", "1", False, None, "mongodb"),
    ]
    assert [tuple(r) for r in tables["ldap_synchronization_attributes"].collect()] == [(1, "mail", "cn", "jpegPhoto")]
    ldap_rows = tables["ldap_config"].collect()
    assert len(ldap_rows) == 1
    lr = ldap_rows[0]
    assert (lr.id, lr.url, lr.base_dn, lr.sync_attributes_id, lr.password_attributes, lr.passwordencodertype) == (
        3, "ldap://dir.example.test", "dc=example", 1, "userPassword", "SHA"
    )
    ad_rows = sorted(tuple(r) for r in tables["active_directory_config"].collect())
    assert ad_rows == [
        (4, "ldap://ad.example.test", "dc=corp", None, "corp.example.test"),
        (5, "ldap://ad.example.test", "dc=corp", None, "corp.example.test"),
    ]


def test_full_run_loads_settings_with_one_integration_id_space(spark, data_dir, tmp_path):
    from docshift.plans.context import Migration
    from docshift.plans.migration import run_migration

    export = tmp_path / "export"
    export.mkdir()
    odd = os.path.join(data_dir, "odd")
    written_below = {"oauth_access_token.parquet", "server_settings.parquet", "auth_config.parquet"}
    for name in set(os.listdir(odd)) - written_below:
        os.symlink(os.path.join(odd, name), export / name)
    members = spark.read.parquet(os.path.join(odd, "members.parquet")).select("_id").limit(1).first()[0]
    _frame(spark, "oauth_access_token", [("t1", b"\x01", "a", members, "ui", None, None),
                                         ("t2", b"\x02", "b", "nobody-here", "ui", None, None)]) \
        .write.parquet(str(export / "oauth_access_token.parquet"))
    mail = (True, "smtp.example.test", 25, "smtp", True, False, False, "mailer", "pw", "rp@example.test")
    _frame(spark, "server_settings", [("s1", "inst", ((False,),), mail, None, None)]) \
        .write.parquet(str(export / "server_settings.parquet"))
    ad = (True, "ldap://ad.example.test", "dc=corp", "corp.example.test", ("mail", "cn", None))
    _frame(spark, "auth_config", [("a1", None, ad)]).write.parquet(str(export / "auth_config.parquet"))

    target = str(tmp_path / "target")
    counts = {r.table: r.rows for r in run_migration(Migration(spark, str(export)), target, str(tmp_path / "store")).collect()}
    assert counts["oauth_access_token"] == 2
    assert counts["server_settings"] == 2
    assert counts["active_directory_config"] == 1
    integration = spark.read.parquet(os.path.join(target, "integration"))
    ids = [r.id for r in integration.collect()]
    assert len(ids) == len(set(ids))
    first = {r.name: r.id for r in integration.filter("name in ('email server', 'ad')").collect()}
    assert first == {"email server": 1, "ad": 2}
    assert integration.filter("name not in ('email server', 'ad')").agg({"id": "min"}).first()[0] in (None, 3)


def test_settings_jobs_name_the_missing_collection(spark, data_dir, tmp_path):
    os.symlink(os.path.join(data_dir, "sf0.001", "members.parquet"), tmp_path / "members.parquet")
    with pytest.raises(ValueError, match="oauth_access_token"):
        jobs.migrate_tokens(spark, str(tmp_path))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_service_integrations_hold_every_section_that_is_present(spark, data_dir, folder):
    source = os.path.join(data_dir, folder)
    expected = {}
    for s in pq.read_table(os.path.join(source, "server_settings.parquet")).to_pylist():
        if (mail := s["serverEmailDetails"]) is not None:
            expected[s["_id"], "email server"] = (2, mail["enabled"], mail["username"], {k: v for k, v in mail.items() if v is not None})
    for a in pq.read_table(os.path.join(source, "auth_config.parquet")).to_pylist():
        for section, name in [("ldap", "ldap"), ("activeDirectory", "ad")]:
            if a[section] is not None:
                expected[a["_id"], name] = (1, a[section]["enabled"], "mongodb", None)
    rows = jobs.service_integrations(spark, source).collect()
    got = {(r.source_id, r.name): (r.type, r.enabled, r.creator, r.params and json.loads(r.params)["params"]) for r in rows}
    assert got == expected and expected
    assert len({r.id for r in rows}) == len(rows) == len(expected)
