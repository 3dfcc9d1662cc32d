"""Users, role grants, project contacts and inferred organisations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cloudtally.functions.columns import nonzero
from cloudtally.sources.identities import attributes

MANAGER = "TenantManager"
MEMBER = "Member"


def user_project_grants(grants: DataFrame) -> DataFrame:
    """Direct grants of a role to a user on a project."""
    return grants.filter(F.lower("type") == "userproject")


def user_table(accounts: DataFrame, identities: DataFrame) -> DataFrame:
    """Accounts that have a federated identity, with display name and email.

    An account with several identities takes the one with the greatest
    email, then display name, then identity id (NULL lowest).  Identities
    are reduced to one row per user before the join, combining map-side.
    """
    best = identities.groupBy("user_id").agg(
        F.max(F.struct("email", "displayname", "id")).alias("_best"))
    return accounts.join(best, accounts["id"] == best["user_id"], "inner").select(
        accounts["id"],
        F.col("_best.displayname").alias("name"),
        F.col("_best.email").alias("email"),
        F.col("default_project_id").alias("default_project"),
        nonzero(F.col("enabled")).alias("enabled"),
    )


def role_table(grants: DataFrame, role_names: DataFrame, accounts: DataFrame,
               projects: DataFrame) -> DataFrame:
    """Valid (role, user, project) triples from direct user-on-project grants.

    Grants naming an unknown role, user or project drop out.  Two role ids
    with the same name give one row.
    """
    roles = role_names.select(F.col("id").alias("role_id"), F.col("name").alias("role"))
    users = accounts.select(F.col("id").alias("actor_id"))
    targets = projects.select(F.col("id").alias("target_id"))
    valid = (
        user_project_grants(grants)
        .join(roles, "role_id", "inner")
        .join(users, "actor_id", "left_semi")
        .join(targets, "target_id", "left_semi")
    )
    return valid.select("role", F.col("actor_id").alias("user"),
                        F.col("target_id").alias("project")).distinct()


def project_contacts(grants: DataFrame, role_names: DataFrame, identities: DataFrame) -> DataFrame:
    """One contact per project: a manager if any, else a member, with a federated identity.

    Among holders of the same role the greatest user id wins, and for that
    user the identity with the greatest id.  The choice is an aggregate per
    project, combined map-side, so a project with very many grants is never
    gathered into one task.
    """
    lowered = F.lower("name")
    roles = role_names.filter(lowered.isin(MANAGER.lower(), MEMBER.lower())).select(
        F.col("id").alias("role_id"),
        F.when(lowered == MANAGER.lower(), F.lit(1)).otherwise(F.lit(0)).alias("priority"),
    )
    holders = user_project_grants(grants).join(roles, "role_id", "inner")
    newest_identity = identities.groupBy(F.col("user_id").alias("actor_id")).agg(
        F.max("id").alias("identity_id"))
    with_identity = holders.join(newest_identity, "actor_id", "inner")
    best = with_identity.groupBy("target_id").agg(
        F.max(F.struct("priority", "actor_id", "identity_id")).alias("_c"))
    return best.select(
        F.col("target_id").alias("project_id"),
        F.when(F.col("_c.priority") == 1, F.lit(MANAGER)).otherwise(F.lit(MEMBER)).alias("role"),
        F.col("_c.actor_id").alias("user_id"),
        F.col("_c.identity_id").alias("identity_id"),
    )


def organisation_of(attrs: Column) -> Column:
    """Organisation named in federated attributes, else the mail domain.

    The value of the greatest key (case-sensitive, by code point) that
    contains 'organi' or 'orgini' and not 'type'; when that is NULL or empty,
    the text after the first '@' of ``mail`` up to the next '@'.
    """
    keys = F.filter(
        F.map_keys(attrs),
        lambda k: (k.contains("organi") | k.contains("orgini")) & ~k.contains("type"),
    )
    named = F.try_element_at(attrs, F.array_max(keys))
    mail = F.try_element_at(attrs, F.lit("mail"))
    domain = F.when(mail.contains("@"), F.get(F.split(mail, "@"), 1))
    return F.when(attrs.isNotNull(), F.when(F.coalesce(named, F.lit("")) == "", domain).otherwise(named))


def project_organisation(contacts: DataFrame, identities: DataFrame) -> DataFrame:
    """Each contacted project's organisation, from its contact's identity attributes.

    Only the contacts' identities are decoded: the join runs first, so the
    Python decoder sees at most one identity per project.
    """
    blobs = identities.select(F.col("id").alias("identity_id"), "shibboleth_attributes")
    joined = contacts.join(blobs, "identity_id", "left")
    return joined.select(
        "project_id",
        organisation_of(attributes(F.col("shibboleth_attributes"))).alias("organisation"),
    )
