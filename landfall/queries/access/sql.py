"""DuckDB reference SQL for the access queries, run against the input tables. Each constant is named after its query."""

_COMMON_CTES = """
    WITH RECURSIVE
    user_ids AS (SELECT user_name AS email, min(user_id) AS user_id FROM directory_users GROUP BY ALL),
    group_ids AS (SELECT display_name AS group_name, min(group_id) AS group_id FROM directory_groups GROUP BY ALL),
    members AS (
        SELECT DISTINCT * FROM (SELECT group_id, unnest(members).member_id AS member_id FROM directory_groups)
        WHERE member_id IS NOT NULL),
    user_members AS (SELECT group_id, user_id FROM members JOIN directory_users ON user_id = member_id),
    nesting AS (SELECT * FROM members WHERE member_id IN (SELECT group_id FROM directory_groups)),
    wanted AS (
        SELECT DISTINCT * FROM (SELECT email, unnest(group_names) AS group_name FROM wanted_users)
        WHERE email IS NOT NULL AND group_name IS NOT NULL),
    resolved AS (SELECT * FROM wanted LEFT JOIN user_ids USING (email) LEFT JOIN group_ids USING (group_name)),
    missing AS (SELECT * FROM resolved ANTI JOIN user_members USING (user_id, group_id)),
    listed AS (SELECT object_name, g.* FROM (SELECT object_name, unnest(permissions) AS g FROM object_grants)),
    addressed AS (
        SELECT object_name, if(user_name IS NULL, 'group', 'user') AS kind,
               coalesce(user_name, group_name) AS principal,
               permission
        FROM listed WHERE principal IS NOT NULL),
    grants AS (
        SELECT DISTINCT object_name, kind, principal, upper(permission) AS permission_level
        FROM addressed WHERE object_name IS NOT NULL AND permission IS NOT NULL),
    user_grants AS (SELECT * FROM grants JOIN user_ids ON kind = 'user' AND principal = email),
    group_grants AS (SELECT * FROM grants JOIN group_ids ON kind = 'group' AND principal = group_name),
    contained(top, group_id, hops) USING KEY (top, group_id) AS (
        SELECT group_id, group_id, 0 FROM directory_groups
        UNION ALL
        SELECT DISTINCT c.top, member_id, c.hops + 1 FROM contained c JOIN nesting USING (group_id)
        WHERE NOT EXISTS (SELECT 1 FROM recurring.contained r WHERE r.top = c.top AND r.group_id = member_id))"""

EXPLODE_MEMBERSHIPS = f"{_COMMON_CTES} SELECT * FROM wanted"

RESOLVE_USERS = """
    SELECT email AS principal_name, count(user_id) AS matches, min(user_id) AS existing_id, matches = 0 AS to_create
    FROM (SELECT DISTINCT email FROM wanted_users WHERE email IS NOT NULL)
    LEFT JOIN directory_users ON email = user_name GROUP BY email"""

RESOLVE_GROUPS = """
    SELECT name AS principal_name, count(group_id) AS matches, min(group_id) AS existing_id, matches = 0 AS to_create
    FROM (SELECT DISTINCT unnest(group_names) AS name FROM wanted_users WHERE email IS NOT NULL)
    LEFT JOIN directory_groups ON name = display_name WHERE name IS NOT NULL GROUP BY name"""

RESOLVE_PRINCIPALS = f"""
    SELECT 'user' AS kind, * FROM ({RESOLVE_USERS}) UNION ALL SELECT 'group', * FROM ({RESOLVE_GROUPS})"""

MEMBERSHIP_EXISTS = f"{_COMMON_CTES} SELECT * FROM resolved SEMI JOIN user_members USING (user_id, group_id)"

MEMBERSHIPS_TO_ADD = f"{_COMMON_CTES} SELECT * FROM missing"

MERGE_MEMBERSHIPS = f"""{_COMMON_CTES}
    SELECT *, false AS added FROM members UNION ALL
    SELECT coalesce(group_id, 'group-' || sha256(group_name)), coalesce(user_id, 'user-' || sha256(email)), true
    FROM missing"""

DIRECTORY_SYNC = f"""{_COMMON_CTES}
    SELECT group_id, display_name AS group_name, member_id, user_name, false AS added
    FROM members JOIN directory_groups USING (group_id) LEFT JOIN directory_users ON user_id = member_id
    UNION ALL SELECT group_id, group_name, user_id, email, true FROM missing"""

DIRECTORY_CHANGE_REQUESTS = f"""{_COMMON_CTES}
    SELECT 'create_user' AS action, principal_name AS email, NULL::VARCHAR AS group_name, 'Users' AS endpoint,
           printf('{{"schemas":["urn:ietf:params:scim:schemas:core:2.0:User"],"userName":%s,'
                  || '"emails":[{{"value":%s}}]}}',
                  to_json(principal_name), to_json(principal_name)) AS body
    FROM ({RESOLVE_USERS}) WHERE to_create
    UNION ALL
    SELECT 'create_group', NULL, principal_name, 'Groups',
           printf('{{"schemas":["urn:ietf:params:scim:schemas:core:2.0:Group"],"displayName":%s}}',
                  to_json(principal_name))
    FROM ({RESOLVE_GROUPS}) WHERE to_create
    UNION ALL
    SELECT 'add_member', email, group_name, 'Groups/' || coalesce(group_id, 'bulkId:' || group_name),
           printf('{{"schemas":["urn:ietf:params:scim:api:messages:2.0:PatchOp"],'
                  || '"Operations":[{{"op":"add","path":"members","value":[{{"value":%s}}]}}]}}',
                  to_json(coalesce(user_id, 'bulkId:' || email)))
    FROM missing"""

MEMBERSHIP_DRIFT = f"""{_COMMON_CTES}
    SELECT email AS user_name, group_name, r.user_id, r.group_id, if(m.user_id IS NULL, 'missing', 'present') AS state
    FROM resolved r LEFT JOIN user_members m USING (user_id, group_id)
    UNION ALL
    SELECT user_name, display_name, user_id, group_id, 'unlisted'
    FROM user_members ANTI JOIN resolved USING (user_id, group_id)
    JOIN directory_users USING (user_id) JOIN directory_groups USING (group_id)"""

EFFECTIVE_PERMISSIONS = f"""{_COMMON_CTES}
    SELECT email, permission, count(DISTINCT group_name) AS via_groups, min(group_name) AS first_group
    FROM wanted JOIN (SELECT group_name, unnest(permissions) AS permission FROM group_permissions) USING (group_name)
    WHERE permission IS NOT NULL GROUP BY ALL"""

NESTED_GROUP_MEMBERS = f"""{_COMMON_CTES}
    SELECT top AS group_id, user_id, min(hops) + 1 AS depth
    FROM contained JOIN user_members USING (group_id) GROUP BY top, user_id"""

GROUP_CYCLES = f"""{_COMMON_CTES},
    reaches AS (SELECT DISTINCT top, member_id FROM contained JOIN nesting USING (group_id))
    SELECT group_id, display_name, min(a.member_id) AS ring_id, count(*) AS ring_size
    FROM directory_groups JOIN reaches a ON a.top = group_id
    JOIN reaches b ON b.top = a.member_id AND b.member_id = a.top
    GROUP BY ALL"""

DUPLICATE_IDENTITIES = """
    WITH RECURSIVE
    addresses AS (
        SELECT user_id, lower(trim(unnest(list_append(emails, user_name)), ' ')) AS address FROM directory_users),
    links AS (
        SELECT DISTINCT a.user_id, b.user_id AS other FROM addresses a JOIN addresses b USING (address)
        WHERE address != ''),
    chains AS (SELECT * FROM links UNION SELECT c.user_id, l.other FROM chains c JOIN links l ON l.user_id = c.other)
    SELECT user_id, user_name, min(other) AS person_id, count(*) AS accounts
    FROM directory_users JOIN chains USING (user_id) GROUP BY ALL HAVING accounts > 1"""

SIMILAR_GROUPS = f"""{_COMMON_CTES},
    sized AS (SELECT *, count(*) OVER (PARTITION BY group_id) AS size FROM members QUALIFY size >= 5)
    SELECT a.group_id AS group_a, b.group_id AS group_b, count(*) AS shared_members,
           count(*) / (a.size + b.size - count(*)) AS similarity
    FROM sized a JOIN sized b ON a.member_id = b.member_id AND a.group_id < b.group_id
    GROUP BY group_a, group_b, a.size, b.size HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))"""

EXPLODE_GRANTS = f"{_COMMON_CTES} SELECT * FROM addressed"

PERMISSION_SPELLINGS = f"""{_COMMON_CTES}
    SELECT permission, upper(permission) AS permission_level, count(*) AS grants FROM addressed GROUP BY ALL"""

ORDERED_ACCESS_LISTS = f"""{_COMMON_CTES}
    SELECT object_name,
           row_number() OVER (PARTITION BY object_name ORDER BY kind, principal, permission_level) - 1 AS position,
           kind, principal, permission_level
    FROM grants"""

ACL_PUBLISH = f"""{_COMMON_CTES}
    SELECT object_name, count(*) AS grant_count,
           '{{"access_control_list":[' || string_agg(
               printf('{{"%s_name":%s,"permission_level":%s}}', kind, to_json(principal), to_json(permission_level)),
               ',' ORDER BY kind, principal, permission_level) || ']}}' AS acl_json
    FROM grants GROUP BY object_name"""

UNPUBLISHED_DOCUMENTS = ACL_PUBLISH

ACL_REPUBLISH = """
    WITH grants AS (
        SELECT object_name, g.user_name IS NULL, coalesce(g.user_name, g.group_name) AS principal, upper(g.permission),
               bool_or(listed_at IS NULL OR listed_at < '2025-03-15') AS was_published
        FROM (SELECT object_name, listed_at, unnest(permissions) AS g FROM object_grants)
        WHERE object_name IS NOT NULL AND principal IS NOT NULL AND g.permission IS NOT NULL GROUP BY ALL)
    SELECT object_name,
           CASE WHEN bool_and(was_published) THEN 'unchanged' WHEN bool_or(was_published) THEN 'replaced'
                ELSE 'created' END AS action,
           count(*) FILTER (was_published) AS grants_before, count(*) AS grants_after
    FROM grants GROUP BY object_name"""

GRANT_AUDIT = f"""{_COMMON_CTES},
    findings AS (
        SELECT object_name, coalesce(user_name, group_name) AS principal, unnest([
            CASE WHEN object_name IS NULL THEN 'no_object' END,
            CASE WHEN user_name IS NULL AND group_name IS NULL THEN 'no_principal' END,
            CASE WHEN user_name IS NOT NULL AND group_name IS NOT NULL THEN 'group_ignored' END,
            CASE WHEN permission IS NULL THEN 'no_permission' END,
            CASE WHEN user_name IS NULL THEN NULL
                 WHEN user_name NOT IN (SELECT email FROM user_ids) THEN 'unknown_user'
                 WHEN user_name NOT IN (SELECT user_name FROM directory_users WHERE is_active IS NOT FALSE)
                 THEN 'inactive_user' END,
            CASE WHEN user_name IS NULL AND group_name IS NOT NULL
                      AND group_name NOT IN (SELECT display_name FROM directory_groups) THEN 'unknown_group' END
        ]) AS finding
        FROM listed)
    SELECT *, count(*) AS occurrences FROM findings WHERE finding IS NOT NULL GROUP BY ALL"""

EFFECTIVE_OBJECT_ACCESS = f"""{_COMMON_CTES}
    SELECT object_name, user_id, permission_level, bool_or(kind = 'user') AS is_direct,
           count(DISTINCT group_id) AS via_groups
    FROM (FROM user_grants UNION ALL BY NAME FROM group_grants JOIN user_members USING (group_id)) GROUP BY ALL"""

ACCESS_GAINED_BY_SYNC = f"""{_COMMON_CTES},
    held AS (
        SELECT principal AS email, object_name, permission_level FROM grants WHERE kind = 'user' UNION
        SELECT email, object_name, permission_level
        FROM group_grants JOIN user_members USING (group_id) JOIN user_ids USING (user_id))
    SELECT email, object_name, permission_level, count(DISTINCT group_name) AS via_groups
    FROM (FROM wanted JOIN grants ON kind = 'group' AND principal = group_name)
    ANTI JOIN held USING (email, object_name, permission_level) GROUP BY ALL"""

NESTED_OBJECT_ACCESS = f"""{_COMMON_CTES},
    reached AS (
        SELECT user_id, object_name, min(hops) AS hops FROM (
            SELECT user_id, object_name, 0 AS hops FROM user_grants UNION ALL
            SELECT user_id, object_name, hops
            FROM contained JOIN user_members USING (group_id) JOIN group_grants g ON g.group_id = top)
        GROUP BY ALL)
    SELECT user_id, count(object_name) AS reachable_objects, count(*) FILTER (hops > 0) AS nested_only
    FROM directory_users LEFT JOIN reached USING (user_id) GROUP BY ALL"""

USER_OFFBOARDING = f"""{_COMMON_CTES},
    emails AS (SELECT email FROM wanted_users WHERE email IS NOT NULL),
    users AS (
        SELECT *, EXISTS (FROM emails) AND (is_active IS FALSE OR user_name NOT IN (FROM emails)) AS leaves
        FROM directory_users),
    held(target_kind, target, goes) AS (
        SELECT 'group', group_id, member_id IN (SELECT user_id FROM users WHERE leaves) FROM members
        UNION ALL
        SELECT 'object', object_name,
               kind = 'user' AND principal IN (SELECT user_name FROM users GROUP BY ALL HAVING bool_and(leaves))
        FROM grants)
    SELECT target_kind, target, if(target_kind = 'object' AND bool_and(goes), 'withdrawn', 'updated') AS action,
           count(*) FILTER (goes) AS removed, count(*) FILTER (NOT goes) AS remaining
    FROM held GROUP BY target_kind, target HAVING bool_or(goes)"""
