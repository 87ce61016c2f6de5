"""Reference SQL (DuckDB dialect) stating what the jobs of `frameyard.plans.jobs` return.

Each constant is written from the definition of its result, not from the
Spark plan: the snapshots, for example, count files per entity and day by
brute force, and keys are plain `row_number()` ranks. They run over the same
Parquet tables registered as views under their table names, and the tests
compare each job with its SQL. Timestamps are cut into days in UTC.
"""

# Calendar days 2020-01-02 .. 2026-06-30 and their keys (days since 2020-01-01, plus one).
_DAYS = """days AS (
  SELECT CAST(g AS DATE) AS day, (CAST(g AS DATE) - DATE '2020-01-01' + 1)::BIGINT AS date_key
  FROM generate_series(TIMESTAMP '2020-01-02', TIMESTAMP '2026-06-30', INTERVAL 1 DAY) t(g))"""

_FILE_DAYS = """fd AS (
  SELECT id, user_id, is_favorite,
         CAST(timezone('UTC', uploaded_datetime) AS DATE) AS up_day,
         CAST(timezone('UTC', trashed_datetime) AS DATE) AS tr_day
  FROM mediafiles)"""

DAILY_USER_ACTIVITY_SQL = f"""
WITH {_DAYS}, {_FILE_DAYS},
u AS (SELECT id AS user_id, row_number() OVER (ORDER BY id)::BIGINT AS user_key FROM users)
SELECT days.date_key, u.user_key,
  count(fd.id) FILTER (WHERE fd.up_day = days.day)::BIGINT AS num_files_uploaded_today,
  count(fd.id) FILTER (WHERE fd.tr_day IS NULL OR fd.tr_day > days.day)::BIGINT AS total_files,
  count(fd.id) FILTER (WHERE fd.tr_day <= days.day)::BIGINT AS total_trashed_files
FROM u CROSS JOIN days LEFT JOIN fd ON fd.user_id = u.user_id AND fd.up_day <= days.day
GROUP BY days.date_key, u.user_key
"""

DAILY_ALBUM_STATS_SQL = f"""
WITH {_DAYS}, {_FILE_DAYS},
a AS (SELECT id AS album_id, row_number() OVER (ORDER BY id)::BIGINT AS album_key
      FROM albums WHERE user_id IN (SELECT id FROM users)),
lf AS (SELECT l.album_id, fd.* FROM mediafiles_albums l JOIN fd ON fd.id = l.mediafile_id)
SELECT a.album_key, days.date_key,
  count(lf.id)::BIGINT AS mediafile_count,
  count(lf.id) FILTER (WHERE lf.is_favorite)::BIGINT AS favorites_count,
  count(lf.id) FILTER (WHERE lf.tr_day <= days.day)::BIGINT AS trashed_count
FROM a CROSS JOIN days LEFT JOIN lf ON lf.album_id = a.album_id AND lf.up_day <= days.day
GROUP BY a.album_key, days.date_key
"""

DUPLICATE_PAIRS_ON_RUN_DAY_SQL = """
WITH mf AS (SELECT id, user_id, row_number() OVER (ORDER BY id)::BIGINT AS k FROM mediafiles),
u AS (SELECT id AS user_id, row_number() OVER (ORDER BY id)::BIGINT AS user_key FROM users)
SELECT 2373::BIGINT AS date_key, u.user_key, m1.k AS mediafile1_key, m2.k AS mediafile2_key, 1::BIGINT AS duplicate_pair_count
FROM duplicates d JOIN mf m1 ON m1.id = d.mediafile_1_id JOIN mf m2 ON m2.id = d.mediafile_2_id JOIN u ON u.user_id = m1.user_id
"""

LIVE_TAG_LINKS_SQL = """
WITH mf AS (SELECT id, trashed_datetime, row_number() OVER (ORDER BY id)::BIGINT AS k FROM mediafiles),
t AS (SELECT id, row_number() OVER (ORDER BY id)::BIGINT AS k FROM tags WHERE user_id IN (SELECT id FROM users))
SELECT l.id AS mediafiles_tags_id, mf.k AS mediafile_key, t.k AS tag_key
FROM mediafiles_tags l JOIN mf ON mf.id = l.mediafile_id JOIN t ON t.id = l.tag_id
WHERE mf.trashed_datetime IS NULL OR mf.trashed_datetime >= TIMESTAMPTZ '2026-07-01 00:00:00+00'
"""

FIRST_BRIDGE_LOAD_SQL = f"""
WITH live AS ({LIVE_TAG_LINKS_SQL})
SELECT row_number() OVER (ORDER BY mediafiles_tags_id)::BIGINT AS id, mediafiles_tags_id, mediafile_key, tag_key,
       DATE '2026-06-30' AS start_date, CAST(NULL AS DATE) AS end_date, TRUE AS is_current
FROM live
"""

TAG_ADDED_ON_FIRST_LOAD_SQL = f"""
SELECT 2373::BIGINT AS date_key, id AS bridge_tag_key, 'Tag added' AS event_type, 1::BIGINT AS event_count
FROM ({FIRST_BRIDGE_LOAD_SQL}) b
"""

FIRST_PREFERENCE_VERSIONS_SQL = """
WITH u AS (SELECT id AS user_id, row_number() OVER (ORDER BY id)::BIGINT AS user_key FROM users)
SELECT row_number() OVER (ORDER BY p.id)::BIGINT AS id, p.id AS user_preferences_id, u.user_key,
       DATE '2026-06-30' AS start_date, CAST(NULL AS DATE) AS end_date, TRUE AS is_current, p.is_dark_theme, p.is_ai_allowed
FROM user_preferences p JOIN u ON u.user_id = p.user_id
"""

ALBUMS_WITH_OWNER_KEYS_SQL = """
WITH u AS (SELECT id AS user_id, row_number() OVER (ORDER BY id)::BIGINT AS user_key FROM users)
SELECT a.id AS album_id, a.name, u.user_key FROM albums a JOIN u ON u.user_id = a.user_id
"""

URL_SURROGATE_KEYS_SQL = """
SELECT object_storage_url, row_number() OVER (ORDER BY object_storage_url COLLATE "binary")::BIGINT AS surrogate_key FROM mediafiles
"""

PAIRS_WITH_RUN_DAY_KEY_SQL = "SELECT mediafile_1_id, mediafile_2_id, 2373::BIGINT AS date_key FROM duplicates"

# Feed items: split on commas, strip U+0020 at both ends, drop empty items, keep repeats.
_ALBUM_ITEMS = """items AS (
  SELECT object_storage_url, trim(x, ' ') AS name
  FROM (SELECT object_storage_url, unnest(string_split(album_names, ',')) AS x FROM feed_albums_tags WHERE album_names IS NOT NULL)
  WHERE trim(x, ' ') <> '')"""
_TAG_ITEMS = _ALBUM_ITEMS.replace("album_names", "tag_names")

ALBUM_NAME_ITEMS_SQL = f"WITH {_ALBUM_ITEMS} SELECT object_storage_url, name AS album_name FROM items"
TAG_NAME_ITEMS_SQL = f"WITH {_TAG_ITEMS} SELECT object_storage_url, name AS tag_name FROM items"

# New users: distinct (name, email) of the upload feed with an unseen email, ranked by email.
_NEW_USERS = """new_users AS (
  SELECT (SELECT max(id) FROM users) + row_number() OVER (ORDER BY email COLLATE "binary") AS id, email, display_name
  FROM (SELECT DISTINCT user_email AS email, user_name AS display_name FROM feed_users_mediafiles
        WHERE user_email IS NOT NULL AND user_email NOT IN (SELECT email FROM users)))"""

NEW_USERS_SQL = f"WITH {_NEW_USERS} SELECT id::BIGINT AS id, email, display_name FROM new_users"

_BOOL = """CASE WHEN lower(trim({c})) IN ('true','t','yes','y','on','1') THEN TRUE
     WHEN lower(trim({c})) IN ('false','f','no','n','off','0') THEN FALSE END"""


def _ts(c: str) -> str:
    # ISO 8601 text; a time without a zone is UTC.
    return (
        f"CASE WHEN {c} IS NULL OR {c} = '' THEN NULL "
        f"WHEN regexp_matches({c}, '(Z|[+-][0-9][0-9](:?[0-9][0-9])?)$') THEN CAST({c} AS TIMESTAMPTZ) "
        f"ELSE CAST(({c} || '+00') AS TIMESTAMPTZ) END"
    )


_NEW_FILES = f"""{_NEW_USERS},
all_users AS (SELECT id, email FROM users UNION ALL SELECT id, email FROM new_users),
typed AS (
  SELECT u.id AS user_id, f.object_storage_url,
         {_BOOL.format(c="f.is_favorite")} AS is_favorite,
         {_ts("f.trashed_datetime")} AS trashed_datetime,
         {_ts("f.uploaded_datetime")} AS uploaded_datetime
  FROM feed_users_mediafiles f JOIN all_users u ON u.email = f.user_email
  WHERE f.object_storage_url IS NOT NULL AND f.object_storage_url NOT IN (SELECT object_storage_url FROM mediafiles)),
firsts AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY object_storage_url
           ORDER BY user_id, is_favorite, trashed_datetime NULLS FIRST, uploaded_datetime) AS r FROM typed) WHERE r = 1),
new_files AS (
  SELECT (SELECT max(id) FROM mediafiles) + row_number() OVER (ORDER BY object_storage_url COLLATE "binary") AS id,
         user_id, object_storage_url, is_favorite, trashed_datetime, uploaded_datetime FROM firsts),
all_files AS (SELECT id, user_id, object_storage_url FROM mediafiles UNION ALL SELECT id, user_id, object_storage_url FROM new_files)"""

NEW_FILES_SQL = f"WITH {_NEW_FILES} SELECT id::BIGINT AS id, user_id, object_storage_url, is_favorite, trashed_datetime, uploaded_datetime FROM new_files"


def _new_owned(table: str, items: str) -> str:
    return f"""{_NEW_FILES}, {items},
wanted AS (SELECT DISTINCT f.user_id, i.name FROM items i JOIN all_files f ON f.object_storage_url = i.object_storage_url),
fresh AS (SELECT w.* FROM wanted w WHERE NOT EXISTS (SELECT 1 FROM {table} o WHERE o.user_id = w.user_id AND o.name = w.name)),
new_owned AS (SELECT (SELECT max(id) FROM {table}) + row_number() OVER (ORDER BY user_id, name COLLATE "binary") AS id, user_id, name FROM fresh)"""


def _new_owned_sql(table: str, items: str) -> str:
    return (
        f"WITH {_new_owned(table, items)} SELECT id::BIGINT AS id, user_id, name, "
        "TIMESTAMPTZ '2027-01-01 00:00:00+00' AS created_datetime, TIMESTAMPTZ '2027-01-01 00:00:00+00' AS updated_datetime, "
        "TIMESTAMPTZ '2027-01-01 00:00:00+00' AS viewed_datetime FROM new_owned"
    )


def _new_links_sql(table: str, items: str, links: str, col: str) -> str:
    return f"""WITH {_new_owned(table, items)},
all_owned AS (SELECT id, user_id, name FROM {table} UNION ALL SELECT id, user_id, name FROM new_owned),
pairs AS (SELECT DISTINCT f.id AS mediafile_id, o.id AS {col}
          FROM items i JOIN all_files f ON f.object_storage_url = i.object_storage_url
          JOIN all_owned o ON o.user_id = f.user_id AND o.name = i.name),
fresh_links AS (SELECT p.* FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM {links} l WHERE l.mediafile_id = p.mediafile_id AND l.{col} = p.{col}))
SELECT ((SELECT max(id) FROM {links}) + row_number() OVER (ORDER BY mediafile_id, {col}))::BIGINT AS id, mediafile_id, {col} FROM fresh_links"""


NEW_ALBUMS_SQL = _new_owned_sql("albums", _ALBUM_ITEMS)
NEW_TAGS_SQL = _new_owned_sql("tags", _TAG_ITEMS)
NEW_ALBUM_LINKS_SQL = _new_links_sql("albums", _ALBUM_ITEMS, "mediafiles_albums", "album_id")
NEW_TAG_LINKS_SQL = _new_links_sql("tags", _TAG_ITEMS, "mediafiles_tags", "tag_id")

NEW_DUPLICATE_PAIRS_SQL = f"""WITH {_NEW_FILES},
pairs AS (SELECT DISTINCT least(a.id, b.id) AS mediafile_1_id, greatest(a.id, b.id) AS mediafile_2_id
          FROM feed_duplicates p JOIN all_files a ON a.object_storage_url = p.object_storage_url_1
          JOIN all_files b ON b.object_storage_url = p.object_storage_url_2),
fresh AS (SELECT p.* FROM pairs p WHERE NOT EXISTS (SELECT 1 FROM duplicates d WHERE d.mediafile_1_id = p.mediafile_1_id AND d.mediafile_2_id = p.mediafile_2_id))
SELECT ((SELECT max(id) FROM duplicates) + row_number() OVER (ORDER BY mediafile_1_id, mediafile_2_id))::BIGINT AS id, mediafile_1_id, mediafile_2_id FROM fresh
"""

_PREF_BOOL = """CASE WHEN lower(trim({c})) IN ('true','t','tr','tru','yes','y','ye','on','1') THEN TRUE
     WHEN lower(trim({c})) IN ('false','f','fa','fal','fals','no','n','off','of','0') THEN FALSE END"""

NEW_PREFERENCES_SQL = f"""WITH {_NEW_USERS},
all_users AS (SELECT id, email FROM users UNION ALL SELECT id, email FROM new_users),
typed AS (SELECT u.id AS user_id, {_PREF_BOOL.format(c="p.dark_theme")} AS is_dark_theme, {_PREF_BOOL.format(c="p.is_ai")} AS is_ai_allowed
          FROM feed_user_preferences p JOIN all_users u ON u.email = p.user_email
          WHERE u.id NOT IN (SELECT user_id FROM user_preferences)),
firsts AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY is_dark_theme, is_ai_allowed) AS r FROM typed) WHERE r = 1)
SELECT ((SELECT max(id) FROM user_preferences) + row_number() OVER (ORDER BY user_id))::BIGINT AS id, user_id, is_dark_theme, is_ai_allowed FROM firsts
"""

TYPED_PREFERENCE_FEED_SQL = f"""SELECT user_email, {_PREF_BOOL.format(c="dark_theme")} AS dark_theme, {_PREF_BOOL.format(c="is_ai")} AS is_ai FROM feed_user_preferences"""

UPLOAD_OUTCOMES_SQL = """
WITH r AS (SELECT f.*, (user_email IS NULL OR object_storage_url IS NULL) AS no_owner,
                  object_storage_url IN (SELECT object_storage_url FROM mediafiles) AS known FROM feed_users_mediafiles f)
SELECT 'no_owner' AS outcome, count(*) FILTER (WHERE no_owner)::BIGINT AS rows FROM r
UNION ALL SELECT 'known_url', count(*) FILTER (WHERE NOT no_owner AND known)::BIGINT FROM r
UNION ALL SELECT 'inserted', count(DISTINCT object_storage_url) FILTER (WHERE NOT no_owner AND NOT known)::BIGINT FROM r
UNION ALL SELECT 'batch_repeat', (count(*) FILTER (WHERE NOT no_owner AND NOT known) - count(DISTINCT object_storage_url) FILTER (WHERE NOT no_owner AND NOT known))::BIGINT FROM r
"""

ALBUM_TOP3_BY_FILES_SQL = """
WITH c AS (SELECT a.user_id, a.id AS album_id, a.name, count(l.id)::BIGINT AS files
           FROM albums a LEFT JOIN mediafiles_albums l ON l.album_id = a.id GROUP BY a.user_id, a.id, a.name)
SELECT user_id, rank::INTEGER AS rank, album_id, name, files FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY files DESC, album_id) AS rank FROM c) WHERE rank <= 3
"""

TAG_NAMES_TOP20_SQL = """
WITH f AS (SELECT t.name, count(DISTINCT l.mediafile_id) AS files FROM mediafiles_tags l JOIN tags t ON t.id = l.tag_id GROUP BY t.name),
o AS (SELECT name, count(DISTINCT user_id) AS owners FROM tags GROUP BY name),
n AS (SELECT o.name, coalesce(f.files, 0)::BIGINT AS files, o.owners::BIGINT AS owners FROM o LEFT JOIN f ON f.name = o.name)
SELECT rank::INTEGER AS rank, name, files, owners FROM (
  SELECT *, row_number() OVER (ORDER BY files DESC, name COLLATE "binary") AS rank FROM n) WHERE rank <= 20
"""

PAIRS_PER_FIRST_OWNER_SQL = """
SELECT m1.user_id, count(*)::BIGINT AS pairs,
       count(*) FILTER (WHERE m2.user_id = m1.user_id)::BIGINT AS same_owner_pairs,
       count(*) FILTER (WHERE m2.user_id IS NULL OR m2.user_id <> m1.user_id)::BIGINT AS cross_owner_pairs
FROM duplicates d JOIN mediafiles m1 ON m1.id = d.mediafile_1_id LEFT JOIN mediafiles m2 ON m2.id = d.mediafile_2_id
GROUP BY m1.user_id
"""

DUPLICATE_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT mediafile_1_id AS a, mediafile_2_id AS b FROM duplicates UNION SELECT mediafile_2_id, mediafile_1_id FROM duplicates),
reach(node, other) AS (SELECT a, a FROM e UNION SELECT r.node, e.b FROM reach r JOIN e ON e.a = r.other),
comp AS (SELECT node, min(other) AS cluster_id FROM reach GROUP BY node),
stats AS (SELECT c.cluster_id, count(*)::BIGINT AS cluster_size, count(DISTINCT m.user_id)::BIGINT AS owners
          FROM comp c LEFT JOIN mediafiles m ON m.id = c.node GROUP BY c.cluster_id)
SELECT c.node AS mediafile_id, c.cluster_id, s.cluster_size, s.owners FROM comp c JOIN stats s USING (cluster_id)
"""

TRASHED_BEFORE_UPLOAD_SQL = """
SELECT id AS mediafile_id, user_id, uploaded_datetime, trashed_datetime,
       floor((epoch_us(uploaded_datetime) - epoch_us(trashed_datetime)) / 1000000)::BIGINT AS gap_seconds
FROM mediafiles WHERE trashed_datetime < uploaded_datetime
"""

ORPHAN_OWNERS_SQL = """
SELECT 'album' AS kind, id AS entity_id, user_id, name FROM albums WHERE user_id NOT IN (SELECT id FROM users)
UNION ALL SELECT 'tag', id, user_id, name FROM tags WHERE user_id NOT IN (SELECT id FROM users)
"""

MONTHLY_ACTIVITY_SQL = """
WITH f AS (SELECT user_id, date_trunc('month', timezone('UTC', uploaded_datetime))::DATE AS up_m,
                  date_trunc('month', timezone('UTC', trashed_datetime))::DATE AS tr_m,
                  timezone('UTC', uploaded_datetime) AS up, timezone('UTC', trashed_datetime) AS tr FROM mediafiles),
um AS (SELECT user_id, up_m AS month FROM f UNION SELECT user_id, tr_m FROM f WHERE tr_m IS NOT NULL),
per_user AS (
  SELECT um.user_id, um.month,
    (SELECT count(*) FROM f WHERE f.user_id = um.user_id AND f.up_m = um.month)::BIGINT AS uploads,
    (SELECT count(*) FROM f WHERE f.user_id = um.user_id AND f.tr_m = um.month)::BIGINT AS trashed,
    (SELECT count(*) FROM f WHERE f.user_id = um.user_id AND f.up < um.month + INTERVAL 1 MONTH
        AND (f.tr IS NULL OR f.tr >= um.month + INTERVAL 1 MONTH))::BIGINT AS live_at_end
  FROM um),
months AS (SELECT DISTINCT month FROM um)
SELECT user_id, month, uploads, trashed, live_at_end FROM per_user
UNION ALL
SELECT NULL::BIGINT, m.month,
  (SELECT count(*) FROM f WHERE f.up_m = m.month)::BIGINT,
  (SELECT count(*) FROM f WHERE f.tr_m = m.month)::BIGINT,
  (SELECT count(*) FROM f WHERE f.up < m.month + INTERVAL 1 MONTH AND (f.tr IS NULL OR f.tr >= m.month + INTERVAL 1 MONTH))::BIGINT
FROM months m
"""

SOURCE_ORPHANS_SQL = """
SELECT 'mediafiles.user_id' AS rule, count(*) FILTER (WHERE user_id IS NOT NULL AND user_id NOT IN (SELECT id FROM users))::BIGINT AS orphans FROM mediafiles
UNION ALL SELECT 'mediafiles_albums.mediafile_id', count(*) FILTER (WHERE mediafile_id NOT IN (SELECT id FROM mediafiles))::BIGINT FROM mediafiles_albums
UNION ALL SELECT 'mediafiles_albums.album_id', count(*) FILTER (WHERE album_id NOT IN (SELECT id FROM albums))::BIGINT FROM mediafiles_albums
UNION ALL SELECT 'mediafiles_tags.mediafile_id', count(*) FILTER (WHERE mediafile_id NOT IN (SELECT id FROM mediafiles))::BIGINT FROM mediafiles_tags
UNION ALL SELECT 'mediafiles_tags.tag_id', count(*) FILTER (WHERE tag_id NOT IN (SELECT id FROM tags))::BIGINT FROM mediafiles_tags
UNION ALL SELECT 'duplicates.mediafile_1_id', count(*) FILTER (WHERE mediafile_1_id NOT IN (SELECT id FROM mediafiles))::BIGINT FROM duplicates
UNION ALL SELECT 'duplicates.mediafile_2_id', count(*) FILTER (WHERE mediafile_2_id NOT IN (SELECT id FROM mediafiles))::BIGINT FROM duplicates
UNION ALL SELECT 'user_preferences.user_id', count(*) FILTER (WHERE user_id NOT IN (SELECT id FROM users))::BIGINT FROM user_preferences
"""

SECOND_LOAD_DAYS_SQL = f"SELECT * FROM ({DAILY_USER_ACTIVITY_SQL}) a WHERE date_key BETWEEN 2359 AND 2373"

_LIVE_ON = """SELECT l.id AS mediafiles_tags_id, mf.k AS mediafile_key, t.k AS tag_key
FROM mediafiles_tags l
JOIN (SELECT id, trashed_datetime, row_number() OVER (ORDER BY id)::BIGINT AS k FROM mediafiles) mf ON mf.id = l.mediafile_id
JOIN (SELECT id, row_number() OVER (ORDER BY id)::BIGINT AS k FROM tags WHERE user_id IN (SELECT id FROM users)) t ON t.id = l.tag_id
WHERE mf.trashed_datetime IS NULL OR mf.trashed_datetime >= TIMESTAMPTZ '{end}'"""

REMOVED_ON_RUN_DAY_SQL = f"""
WITH first AS (SELECT row_number() OVER (ORDER BY mediafiles_tags_id)::BIGINT AS id, * FROM ({_LIVE_ON.format(end="2026-06-02 00:00:00+00")}) a),
later AS ({_LIVE_ON.format(end="2026-07-01 00:00:00+00")})
SELECT 2373::BIGINT AS date_key, f.id AS bridge_tag_key, 'Tag removed' AS event_type, 1::BIGINT AS event_count
FROM first f WHERE NOT EXISTS (SELECT 1 FROM later l WHERE l.mediafile_key = f.mediafile_key AND l.tag_key = f.tag_key)
"""

_ISO = r"'^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}([.][0-9]+)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$'"


def _bad_ts(c: str) -> str:
    return (
        f"({c} IS NOT NULL AND {c} <> '' AND (NOT regexp_full_match({c}, {_ISO}) OR "
        f"TRY_CAST(CASE WHEN regexp_matches({c}, '(Z|[+-][0-9][0-9](:?[0-9][0-9])?)$') THEN {c} ELSE {c} || '+00' END AS TIMESTAMPTZ) IS NULL))"
    )


FEED_RULE_BREAKS_SQL = f"""
WITH v AS (
  SELECT 'feed_users_mediafiles' AS feed_name, 'required_missing' AS rule, c AS value
  FROM feed_users_mediafiles, (VALUES ('user_email'), ('object_storage_url'), ('is_favorite'), ('uploaded_datetime')) cols(c)
  WHERE CASE c WHEN 'user_email' THEN user_email WHEN 'object_storage_url' THEN object_storage_url
               WHEN 'is_favorite' THEN is_favorite ELSE uploaded_datetime END IS NULL
     OR CASE c WHEN 'user_email' THEN user_email WHEN 'object_storage_url' THEN object_storage_url
               WHEN 'is_favorite' THEN is_favorite ELSE uploaded_datetime END = ''
  UNION ALL SELECT 'feed_users_mediafiles', 'bad_boolean', is_favorite FROM feed_users_mediafiles
  WHERE is_favorite IS NOT NULL AND is_favorite <> '' AND ({_BOOL.format(c="is_favorite")}) IS NULL
  UNION ALL SELECT 'feed_users_mediafiles', 'bad_timestamp', trashed_datetime FROM feed_users_mediafiles WHERE {_bad_ts("trashed_datetime")}
  UNION ALL SELECT 'feed_users_mediafiles', 'bad_timestamp', uploaded_datetime FROM feed_users_mediafiles WHERE {_bad_ts("uploaded_datetime")}
  UNION ALL SELECT 'feed_duplicates', 'required_missing', 'object_storage_url_1' FROM feed_duplicates WHERE object_storage_url_1 IS NULL
  UNION ALL SELECT 'feed_duplicates', 'required_missing', 'object_storage_url_2' FROM feed_duplicates WHERE object_storage_url_2 IS NULL
  UNION ALL SELECT 'feed_duplicates', 'self_pair', object_storage_url_1 FROM feed_duplicates WHERE object_storage_url_1 = object_storage_url_2
  UNION ALL SELECT 'feed_user_preferences', 'bad_boolean', dark_theme FROM feed_user_preferences
  WHERE dark_theme IS NOT NULL AND ({_BOOL.format(c="dark_theme")}) IS NULL
  UNION ALL SELECT 'feed_user_preferences', 'bad_boolean', is_ai FROM feed_user_preferences
  WHERE is_ai IS NOT NULL AND ({_BOOL.format(c="is_ai")}) IS NULL)
SELECT feed_name, rule, value, count(*)::BIGINT AS rows FROM v GROUP BY 1, 2, 3
UNION ALL
SELECT 'feed_users_mediafiles', 'email_two_names', user_email, count(*)::BIGINT FROM feed_users_mediafiles
WHERE user_email IS NOT NULL AND user_email NOT IN (SELECT email FROM users)
GROUP BY user_email HAVING count(DISTINCT user_name) >= 2
"""

# Row counts of a first load on 2026-06-30: one row per entity for dimensions, entities x 2,372
# days for the daily snapshots, one pair row and one 'Tag added' event per live link.
FIRST_LOAD_ROW_COUNTS_SQL = f"""
WITH live AS ({LIVE_TAG_LINKS_SQL}),
days AS (SELECT (DATE '2026-06-30' - DATE '2020-01-02' + 1) AS n),
owned_albums AS (SELECT count(*) AS n FROM albums WHERE user_id IN (SELECT id FROM users))
SELECT 'dim_user' AS table_name, (SELECT count(*) FROM users)::BIGINT AS rows
UNION ALL SELECT 'dim_date', (DATE '2031-06-30' - DATE '2020-01-01' + 1)::BIGINT
UNION ALL SELECT 'dim_mediafile', (SELECT count(*) FROM mediafiles)::BIGINT
UNION ALL SELECT 'dim_album', (SELECT n FROM owned_albums)::BIGINT
UNION ALL SELECT 'dim_tag', (SELECT count(*) FROM tags WHERE user_id IN (SELECT id FROM users))::BIGINT
UNION ALL SELECT 'dim_user_preferences', (SELECT count(*) FROM user_preferences WHERE user_id IN (SELECT id FROM users))::BIGINT
UNION ALL SELECT 'bridge_tags_mediafiles', (SELECT count(*) FROM live)::BIGINT
UNION ALL SELECT 'fact_album_stats', ((SELECT n FROM owned_albums) * (SELECT n FROM days))::BIGINT
UNION ALL SELECT 'fact_mediafile_activity', ((SELECT count(*) FROM users) * (SELECT n FROM days))::BIGINT
UNION ALL SELECT 'fact_duplicate_mediafiles', (SELECT count(*) FROM ({DUPLICATE_PAIRS_ON_RUN_DAY_SQL}) d)::BIGINT
UNION ALL SELECT 'fact_tagging_activity', (SELECT count(*) FROM live)::BIGINT
"""

SAME_DAY_RERUN_SQL = f"""
SELECT table_name, rows AS rows_first, rows AS rows_second, 0::BIGINT AS changed_rows FROM ({FIRST_LOAD_ROW_COUNTS_SQL}) c
"""

FEED_LOAD_REPORT_SQL = f"""
WITH before AS (
  SELECT 'users' AS table_name, (SELECT count(*) FROM users) AS b, (SELECT count(*) FROM ({NEW_USERS_SQL}) x) AS i
  UNION ALL SELECT 'mediafiles', (SELECT count(*) FROM mediafiles), (SELECT count(*) FROM ({NEW_FILES_SQL}) x)
  UNION ALL SELECT 'albums', (SELECT count(*) FROM albums), (SELECT count(*) FROM ({NEW_ALBUMS_SQL}) x)
  UNION ALL SELECT 'mediafiles_albums', (SELECT count(*) FROM mediafiles_albums), (SELECT count(*) FROM ({NEW_ALBUM_LINKS_SQL}) x)
  UNION ALL SELECT 'tags', (SELECT count(*) FROM tags), (SELECT count(*) FROM ({NEW_TAGS_SQL}) x)
  UNION ALL SELECT 'mediafiles_tags', (SELECT count(*) FROM mediafiles_tags), (SELECT count(*) FROM ({NEW_TAG_LINKS_SQL}) x)
  UNION ALL SELECT 'duplicates', (SELECT count(*) FROM duplicates), (SELECT count(*) FROM ({NEW_DUPLICATE_PAIRS_SQL}) x)
  UNION ALL SELECT 'user_preferences', (SELECT count(*) FROM user_preferences), (SELECT count(*) FROM ({NEW_PREFERENCES_SQL}) x))
SELECT table_name, b::BIGINT AS rows_before, i::BIGINT AS rows_inserted, (b + i)::BIGINT AS rows_after FROM before
"""

# Links live on 2026-06-01 get bridge ids by link id; a link leaves on the UTC day its file is trashed.
_JUNE_LIVE = """june AS (
  SELECT row_number() OVER (ORDER BY l.id)::BIGINT AS id, CAST(timezone('UTC', mf.trashed_datetime) AS DATE) AS tr_day
  FROM mediafiles_tags l
  JOIN (SELECT id, trashed_datetime FROM mediafiles) mf ON mf.id = l.mediafile_id
  JOIN (SELECT id FROM tags WHERE user_id IN (SELECT id FROM users)) t ON t.id = l.tag_id
  WHERE mf.trashed_datetime IS NULL OR mf.trashed_datetime >= TIMESTAMPTZ '2026-06-02 00:00:00+00')"""

DAILY_TAGGING_JUNE_SQL = f"""
WITH {_JUNE_LIVE}
SELECT 2344::BIGINT AS date_key, id AS bridge_tag_key, 'Tag added' AS event_type, 1::BIGINT AS event_count FROM june
UNION ALL
SELECT (tr_day - DATE '2020-01-01' + 1)::BIGINT, id, 'Tag removed', 1::BIGINT FROM june WHERE tr_day BETWEEN DATE '2026-06-02' AND DATE '2026-06-30'
"""

BRIDGE_CLOSED_ON_RUN_DAY_SQL = f"""
WITH {_JUNE_LIVE.replace("row_number() OVER (ORDER BY l.id)::BIGINT AS id,", "row_number() OVER (ORDER BY l.id)::BIGINT AS id, l.id AS link_id, mf.id AS file_id, t.id AS tag_id,")},
mk AS (SELECT id, row_number() OVER (ORDER BY id)::BIGINT AS k FROM mediafiles),
tk AS (SELECT id, row_number() OVER (ORDER BY id)::BIGINT AS k FROM tags WHERE user_id IN (SELECT id FROM users)),
gone AS (SELECT *, tr_day IS NOT NULL AND tr_day <= DATE '2026-06-30' AS closed FROM june)
SELECT g.id, g.link_id AS mediafiles_tags_id, mk.k AS mediafile_key, tk.k AS tag_key, DATE '2026-06-01' AS start_date,
       CASE WHEN closed THEN DATE '2026-06-30' END AS end_date, NOT closed AS is_current
FROM gone g JOIN mk ON mk.id = g.file_id JOIN tk ON tk.id = g.tag_id
"""

SOURCE_NOT_NULL_SQL = """
SELECT 'users' AS table_name, 'id' AS column_name, count(*) FILTER (WHERE id IS NULL)::BIGINT AS null_rows, 0::BIGINT AS empty_rows FROM users
UNION ALL SELECT 'users', 'email', count(*) FILTER (WHERE email IS NULL), 0 FROM users
UNION ALL SELECT 'users', 'display_name', count(*) FILTER (WHERE display_name IS NULL), 0 FROM users
UNION ALL SELECT 'mediafiles', 'id', count(*) FILTER (WHERE id IS NULL), 0 FROM mediafiles
UNION ALL SELECT 'mediafiles', 'user_id', count(*) FILTER (WHERE user_id IS NULL), 0 FROM mediafiles
UNION ALL SELECT 'mediafiles', 'object_storage_url', count(*) FILTER (WHERE object_storage_url IS NULL), 0 FROM mediafiles
UNION ALL SELECT 'mediafiles', 'is_favorite', count(*) FILTER (WHERE is_favorite IS NULL), 0 FROM mediafiles
UNION ALL SELECT 'mediafiles', 'uploaded_datetime', count(*) FILTER (WHERE uploaded_datetime IS NULL), 0 FROM mediafiles
""" + "".join(
    f"UNION ALL SELECT '{t}', '{c}', count(*) FILTER (WHERE {c} IS NULL), 0 FROM {t}\n"
    for t in ("albums", "tags")
    for c in ("id", "user_id", "name", "created_datetime", "updated_datetime", "viewed_datetime")
) + "".join(
    f"UNION ALL SELECT '{t}', '{c}', count(*) FILTER (WHERE {c} IS NULL), 0 FROM {t}\n"
    for t, cols in (
        ("mediafiles_albums", ("id", "mediafile_id", "album_id")),
        ("mediafiles_tags", ("id", "mediafile_id", "tag_id")),
        ("duplicates", ("id", "mediafile_1_id", "mediafile_2_id")),
        ("user_preferences", ("id", "user_id", "is_dark_theme", "is_ai_allowed")),
    )
    for c in cols
) + "".join(
    f"UNION ALL SELECT '{t}', '{c}', count(*) FILTER (WHERE {c} IS NULL), count(*) FILTER (WHERE {c} = '') FROM {t}\n"
    for t, cols in (
        ("feed_users_mediafiles", ("user_name", "user_email", "object_storage_url", "is_favorite", "uploaded_datetime")),
        ("feed_user_preferences", ("user_email", "dark_theme", "is_ai")),
    )
    for c in cols
)


def _dups(rule: str, table: str, cols: tuple[str, ...]) -> str:
    key = " || '|' || ".join(f"CAST({c} AS VARCHAR)" for c in cols)
    nn = " AND ".join(f"{c} IS NOT NULL" for c in cols)
    return f"SELECT '{rule}' AS rule, {key} AS key_value, count(*)::BIGINT AS occurrences FROM {table} WHERE {nn} GROUP BY {', '.join(cols)} HAVING count(*) > 1"


_UNIQUE_RULES = [(f"{t}.id", t, ("id",)) for t in (
    "users", "mediafiles", "albums", "tags", "mediafiles_albums", "mediafiles_tags", "duplicates", "user_preferences")] + [
    ("users.email", "users", ("email",)),
    ("mediafiles.object_storage_url", "mediafiles", ("object_storage_url",)),
    ("albums.user_id,name", "albums", ("user_id", "name")),
    ("tags.user_id,name", "tags", ("user_id", "name")),
    ("mediafiles_albums.mediafile_id,album_id", "mediafiles_albums", ("mediafile_id", "album_id")),
    ("mediafiles_tags.mediafile_id,tag_id", "mediafiles_tags", ("mediafile_id", "tag_id")),
    ("duplicates.mediafile_1_id,mediafile_2_id", "duplicates", ("mediafile_1_id", "mediafile_2_id")),
    ("user_preferences.user_id", "user_preferences", ("user_id",)),
    ("feed_users_mediafiles.object_storage_url", "feed_users_mediafiles", ("object_storage_url",)),
    ("feed_user_preferences.user_email", "feed_user_preferences", ("user_email",)),
]
REPEATED_KEYS_SQL = "\nUNION ALL\n".join(_dups(*r) for r in _UNIQUE_RULES)

FIRST_PREFERENCE_VERSIONS_CLOSED_SQL = """
WITH u AS (SELECT id AS user_id, row_number() OVER (ORDER BY id)::BIGINT AS user_key FROM users)
SELECT row_number() OVER (ORDER BY p.id)::BIGINT AS id, p.id AS user_preferences_id, u.user_key, DATE '2026-06-15' AS start_date,
       CASE WHEN p.id % 5 = 0 THEN DATE '2026-06-30' END AS end_date, p.id % 5 <> 0 AS is_current, p.is_dark_theme, p.is_ai_allowed
FROM user_preferences p JOIN u ON u.user_id = p.user_id
"""

PREFERENCE_VERSIONS_SQL = """
WITH days AS (SELECT user_id, unnest(generate_series(min(changed_datetime)::DATE, DATE '2026-06-30', INTERVAL 1 DAY))::DATE AS day
              FROM preference_log WHERE changed_datetime::DATE <= DATE '2026-06-30' GROUP BY user_id),
held AS (SELECT d.user_id, d.day, arg_max({'t': l.is_dark_theme, 'a': l.is_ai_allowed}, (l.changed_datetime, l.id)) AS s
         FROM days d JOIN preference_log l ON l.user_id = d.user_id AND l.changed_datetime::DATE <= d.day GROUP BY ALL),
marked AS (SELECT *, s IS DISTINCT FROM lag(s) OVER (PARTITION BY user_id ORDER BY day) AS is_new FROM held),
numbered AS (SELECT *, sum(is_new::INT) OVER (PARTITION BY user_id ORDER BY day)::INT AS version FROM marked),
runs AS (SELECT user_id, version, min(day) AS start_date, max(day) AS last_day, any_value(s) AS s, count(*) AS days FROM numbered GROUP BY ALL)
SELECT user_id, version, start_date, CASE WHEN last_day < DATE '2026-06-30' THEN last_day + 1 END AS end_date,
       last_day = DATE '2026-06-30' AS is_current, s.t AS is_dark_theme, s.a AS is_ai_allowed, days FROM runs
"""

ALBUM_GROWTH_SQL = """
WITH days AS (SELECT DISTINCT album_id, logged_datetime::DATE AS date FROM album_link_log),
state AS (SELECT d.album_id, d.date, l.mediafile_id, arg_max(l.is_added, (l.logged_datetime, l.id)) AS now_in,
                 coalesce(arg_max(l.is_added, (l.logged_datetime, l.id)) FILTER (l.logged_datetime::DATE < d.date), false) AS was_in
          FROM days d JOIN album_link_log l ON l.album_id = d.album_id AND l.logged_datetime::DATE <= d.date GROUP BY ALL)
SELECT album_id, date, count(*) FILTER (now_in AND NOT was_in) AS added_files, count(*) FILTER (was_in AND NOT now_in) AS removed_files,
       count(*) FILTER (now_in) AS files
FROM state GROUP BY album_id, date HAVING bool_or(now_in != was_in)
"""

STORAGE_BY_OWNER_SQL = """
WITH f AS (SELECT user_id, date_trunc('month', uploaded_datetime)::DATE AS up, date_trunc('month', trashed_datetime)::DATE AS gone, size_bytes,
                  coalesce(size_bytes, 0) AS size, lower(content_type) LIKE 'video/%' AS video
           FROM mediafiles LEFT JOIN object_inventory USING (object_storage_url)),
months AS (SELECT user_id, unnest(generate_series(min(up), (SELECT max(up) FROM f), INTERVAL 1 MONTH))::DATE AS month FROM f GROUP BY user_id)
SELECT m.user_id, m.month, count(*) FILTER (up = month) AS added_files, coalesce(sum(size) FILTER (up = month), 0)::BIGINT AS added_bytes,
       count(*) AS files, sum(size)::BIGINT AS bytes, coalesce(sum(size) FILTER (gone <= month), 0)::BIGINT AS trashed_bytes,
       coalesce(sum(size) FILTER (video), 0)::BIGINT AS video_bytes, count(*) FILTER (size_bytes IS NULL) AS unsized_files
FROM months m JOIN f ON f.user_id = m.user_id AND f.up <= m.month GROUP BY ALL
"""

RECLAIMABLE_SPACE_SQL = f"""
WITH clusters AS ({DUPLICATE_COMPONENTS_SQL}),
sized AS (SELECT c.cluster_id, m.user_id, coalesce(o.size_bytes, 0) AS size
          FROM clusters c JOIN mediafiles m ON m.id = c.mediafile_id LEFT JOIN object_inventory o USING (object_storage_url)),
sets AS (SELECT user_id, count(*) - 1 AS spare, sum(size) - max(size) AS bytes FROM sized GROUP BY user_id, cluster_id HAVING count(*) > 1)
SELECT user_id, count(*) AS sets, sum(spare)::BIGINT AS spare_files, sum(bytes)::BIGINT AS spare_bytes FROM sets GROUP BY user_id
"""

UPLOADS_BY_PREFERENCE_SQL = """
WITH saved AS (
  SELECT user_id, changed_datetime AS since, arg_max(is_dark_theme, id) AS is_dark_theme, arg_max(is_ai_allowed, id) AS is_ai_allowed
  FROM preference_log GROUP BY ALL)
SELECT date_trunc('month', f.uploaded_datetime AT TIME ZONE 'UTC')::DATE AS month, is_dark_theme, is_ai_allowed,
       count(*) AS files, count(DISTINCT f.user_id) AS users
FROM mediafiles f ASOF LEFT JOIN saved s ON f.user_id = s.user_id AND f.uploaded_datetime >= s.since
GROUP BY ALL"""

LOST_AND_STRAY_OBJECTS_SQL = """
SELECT object_storage_url, 'lost' AS problem, count(*) AS files, count(*) FILTER (trashed_datetime IS NULL) AS live_files, NULL::BIGINT AS size_bytes
FROM mediafiles WHERE object_storage_url NOT IN (SELECT object_storage_url FROM object_inventory) GROUP BY ALL
UNION ALL
SELECT object_storage_url, 'stray', 0, 0, size_bytes
FROM object_inventory WHERE object_storage_url NOT IN (SELECT object_storage_url FROM mediafiles)"""

# Companions by overlap: a self-join of each user's distinct (file, tag) links, ranked by shared files over all files.
COMPANION_TAGS_SQL = """
WITH l AS (SELECT DISTINCT t.user_id, t.id AS tag_id, m.mediafile_id FROM mediafiles_tags m JOIN tags t ON t.id = m.tag_id),
n AS (SELECT tag_id, count(*) AS files FROM l GROUP BY tag_id),
p AS (SELECT a.tag_id, b.tag_id AS companion_tag_id, count(*) AS files_together
      FROM l a JOIN l b ON a.user_id = b.user_id AND a.mediafile_id = b.mediafile_id AND a.tag_id <> b.tag_id GROUP BY ALL),
o AS (SELECT p.*, files_together / (x.files + y.files - files_together) AS overlap
      FROM p JOIN n x ON x.tag_id = p.tag_id JOIN n y ON y.tag_id = companion_tag_id)
SELECT o.*, name AS companion_name, row_number() OVER (PARTITION BY tag_id ORDER BY overlap DESC, companion_tag_id) AS rank
FROM o JOIN tags ON id = companion_tag_id QUALIFY rank <= 5
"""

UPLOADER_RETENTION_SQL = """
WITH f AS (SELECT user_id, date_trunc('month', uploaded_datetime::TIMESTAMPTZ AT TIME ZONE 'UTC')::DATE AS month FROM mediafiles),
c AS (SELECT user_id, min(month) AS cohort_month FROM f GROUP BY user_id),
s AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY cohort_month),
g AS (SELECT s.*, unnest(generate_series(cohort_month, (SELECT max(month) FROM f), INTERVAL 1 MONTH))::DATE AS month FROM s)
SELECT g.cohort_month, g.month, g.cohort_users, count(DISTINCT a.user_id) AS active_users, count(a.user_id) AS files
FROM g LEFT JOIN (SELECT * FROM f JOIN c USING (user_id)) a ON a.cohort_month = g.cohort_month AND a.month = g.month GROUP BY ALL
"""

EXPORTED_FILES_SQL = """
WITH albums_on AS (
    SELECT l.mediafile_id, list_sort(list(DISTINCT a.name)) AS names
    FROM mediafiles_albums l JOIN albums a ON a.id = l.album_id JOIN mediafiles m ON m.id = l.mediafile_id AND m.user_id = a.user_id
    GROUP BY 1
), tags_on AS (
    SELECT l.mediafile_id, list_sort(list(DISTINCT t.name)) AS names
    FROM mediafiles_tags l JOIN tags t ON t.id = l.tag_id JOIN mediafiles m ON m.id = l.mediafile_id AND m.user_id = t.user_id
    GROUP BY 1
)
SELECT m.user_id, m.id AS mediafile_id, m.object_storage_url, m.is_favorite, m.uploaded_datetime, m.trashed_datetime, o.size_bytes, o.content_type,
       coalesce(a.names, []) AS album_names, coalesce(t.names, []) AS tag_names
FROM mediafiles m
LEFT JOIN object_inventory o USING (object_storage_url)
LEFT JOIN albums_on a ON a.mediafile_id = m.id
LEFT JOIN tags_on t ON t.mediafile_id = m.id
WHERE m.user_id IN (SELECT id FROM users)
"""

ORACLES = {
    "refresh_warehouse": FIRST_LOAD_ROW_COUNTS_SQL,
    "refresh_same_day_rerun": SAME_DAY_RERUN_SQL,
    "ingest_feeds": FEED_LOAD_REPORT_SQL,
    "tagging_activity_over_days": DAILY_TAGGING_JUNE_SQL,
    "tagging_replace_day": DAILY_TAGGING_JUNE_SQL,
    "bridge_close": BRIDGE_CLOSED_ON_RUN_DAY_SQL,
    "check_not_null": SOURCE_NOT_NULL_SQL,
    "check_unique": REPEATED_KEYS_SQL,
    "feed_validation_report": FEED_RULE_BREAKS_SQL,
    "user_activity_two_loads": SECOND_LOAD_DAYS_SQL,
    "tag_removed_events": REMOVED_ON_RUN_DAY_SQL,
    "user_daily_activity": DAILY_USER_ACTIVITY_SQL,
    "album_daily_stats": DAILY_ALBUM_STATS_SQL,
    "duplicate_snapshot": DUPLICATE_PAIRS_ON_RUN_DAY_SQL,
    "live_tag_links": LIVE_TAG_LINKS_SQL,
    "bridge_open": FIRST_BRIDGE_LOAD_SQL,
    "tag_added_events": TAG_ADDED_ON_FIRST_LOAD_SQL,
    "preferences_open": FIRST_PREFERENCE_VERSIONS_SQL,
    "lookup_keys": ALBUMS_WITH_OWNER_KEYS_SQL,
    "assign_keys": URL_SURROGATE_KEYS_SQL,
    "stamp_date_key": PAIRS_WITH_RUN_DAY_KEY_SQL,
    "explode_album_names": ALBUM_NAME_ITEMS_SQL,
    "explode_tag_names": TAG_NAME_ITEMS_SQL,
    "ingest_users": NEW_USERS_SQL,
    "ingest_mediafiles": NEW_FILES_SQL,
    "ingest_albums": NEW_ALBUMS_SQL,
    "ingest_tags": NEW_TAGS_SQL,
    "ingest_album_links": NEW_ALBUM_LINKS_SQL,
    "ingest_tag_links": NEW_TAG_LINKS_SQL,
    "ingest_duplicate_pairs": NEW_DUPLICATE_PAIRS_SQL,
    "ingest_preferences": NEW_PREFERENCES_SQL,
    "type_preference_feed": TYPED_PREFERENCE_FEED_SQL,
    "ingest_outcome_report": UPLOAD_OUTCOMES_SQL,
    "album_size_topk": ALBUM_TOP3_BY_FILES_SQL,
    "tag_popularity_topk": TAG_NAMES_TOP20_SQL,
    "duplicate_pairs_by_user": PAIRS_PER_FIRST_OWNER_SQL,
    "duplicate_clusters": DUPLICATE_COMPONENTS_SQL,
    "trash_before_upload_audit": TRASHED_BEFORE_UPLOAD_SQL,
    "orphan_owner_report": ORPHAN_OWNERS_SQL,
    "monthly_activity_rollup": MONTHLY_ACTIVITY_SQL,
    "check_foreign_key": SOURCE_ORPHANS_SQL,
    "preference_history_report": PREFERENCE_VERSIONS_SQL,
    "album_growth_daily": ALBUM_GROWTH_SQL,
    "storage_by_owner": STORAGE_BY_OWNER_SQL,
    "reclaimable_space_by_owner": RECLAIMABLE_SPACE_SQL,
    "uploads_by_preference": UPLOADS_BY_PREFERENCE_SQL,
    "object_store_reconciliation": LOST_AND_STRAY_OBJECTS_SQL,
    "companion_tags": COMPANION_TAGS_SQL,
    "uploader_retention": UPLOADER_RETENTION_SQL,
    "export_user_data": EXPORTED_FILES_SQL,
}
