"""Reference SQL (DuckDB dialect) for the scoring queries, used as independent checks.

``SCORING_CTES`` derives every scoring stage from the raw tables (registered as views
under their own names) with plain joins, windows and CASE expressions; each
``*_SQL`` constant selects one query's rows from it. URL rules are written with
``instr``/``substring`` rather than the regular expressions the Spark jobs use.
"""

from __future__ import annotations


def _after(x: str, token: str = "://") -> str:
    return f"(CASE WHEN instr({x}, '{token}') > 0 THEN substring({x}, instr({x}, '{token}') + {len(token)}) ELSE {x} END)"


def _no_slash(x: str) -> str:
    return f"(CASE WHEN {x} LIKE '%/' THEN substring({x}, 1, length({x}) - 1) ELSE {x} END)"


def _no_www(x: str) -> str:
    return f"(CASE WHEN {x} LIKE 'www.%' THEN substring({x}, 5) ELSE {x} END)"


def _domain(host: str) -> str:
    return f"(CASE WHEN {host} LIKE '%.%.%' THEN substring({host}, instr({host}, '.') + 1) ELSE {host} END)"


def _num(x: str) -> str:
    return f"(CASE WHEN regexp_full_match({x}, '[+-]?[0-9]+(\\.[0-9]*)?') THEN CAST({x} AS DOUBLE) END)"


def _parse(x: str, blank: bool) -> str:
    extra = f" OR {x} = ' '" if blank else ""
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN {x} = '' OR contains({x}, 'No'){extra} THEN 0.0 ELSE {_num(x)} END)"


SCORING_CTES = f"""
WITH
r AS (SELECT DISTINCT * FROM serp_results),
as_of AS (SELECT CAST(max(search_date) + INTERVAL 1 DAY AS DATE) AS d FROM serp_results),
hc AS (SELECT web, count(*) AS hp_count FROM business_locations WHERE web IS NOT NULL GROUP BY web),
lp AS (
  SELECT l.id, l.tenant_id, l.code, l.name, l.country,
    CASE WHEN l.country IS NULL THEN NULL WHEN l.country IN ('US', 'GB') THEN l.country ELSE 'US' END AS country_lookup,
    coalesce(l.industry, t.industry) AS industry, l.web, hc.hp_count
  FROM business_locations l JOIN tenants t ON t.id = l.tenant_id LEFT JOIN hc ON hc.web = l.web),
u0 AS (SELECT r.*, trim(r.url) AS t_url FROM r),
u1 AS (SELECT u0.*, {_after('t_url')} AS url_scrubhttp, {_no_slash('t_url')} AS url_scrublastslash FROM u0),
u2 AS (SELECT u1.*, {_after('url_scrublastslash')} AS c1, split_part(url_scrubhttp, '/', 1) AS subdomain FROM u1),
u3 AS (SELECT u2.*, {_no_www('c1')} AS canonical, {_domain('subdomain')} AS domain FROM u2),
loc0 AS (
  SELECT u3.*, p.id AS location_id, p.web, coalesce(p.industry, t.industry) AS industry,
    coalesce(p.country_lookup, 'US') AS country, coalesce(p.hp_count, 0) AS hp_count
  FROM u3 LEFT JOIN lp p ON p.tenant_id = u3.tenant_id AND p.code = u3.location_code
  LEFT JOIN tenants t ON t.id = u3.tenant_id),
loc1 AS (SELECT loc0.*, {_after('trim(web)')} AS h1 FROM loc0),
loc2 AS (SELECT loc1.*, {_no_www(_no_slash('h1'))} AS hp FROM loc1),
loc3 AS (SELECT loc2.*, {_domain("split_part(hp, '/', 1)")} AS hp_domain FROM loc2),
f AS (
  SELECT loc3.*,
    CASE WHEN canonical = hp AND hp_count <= 3 THEN 1 ELSE 0 END AS is_hp,
    CASE WHEN domain = hp_domain THEN 1 ELSE 0 END AS is_hp_domain,
    CASE WHEN has_map OR google_places_link IS NOT NULL THEN 1 ELSE 0 END AS is_google,
    coalesce(rating, review_link_text) AS rating_raw,
    {_parse('rating', False)} AS rating_num,
    {_parse('review_link_text', True)} AS reviews_num
  FROM loc3),
lst AS (SELECT DISTINCT * FROM source_listings WHERE url <> ''),
cand AS (
  SELECT f.id, s.source, s.url AS l_url, s.is_competitor,
    CASE WHEN f.google_places_link IS NOT NULL
              AND (contains(f.google_places_link, s.url) OR contains(s.url, f.google_places_link)) THEN 2
         WHEN length(f.url) > 3 AND (contains(f.url, s.url) OR contains(s.url, f.url)) THEN 1 END AS pass
  FROM f JOIN lst s ON s.id = f.location_id),
best_match AS (
  SELECT id, source, is_competitor FROM (
    SELECT cand.*, row_number() OVER (PARTITION BY id ORDER BY pass DESC, length(l_url) DESC, source, l_url,
                                      is_competitor NULLS LAST) AS rn
    FROM cand WHERE pass IS NOT NULL) WHERE rn = 1),
bl AS (
  SELECT industry, domain, count(*) AS ct, avg(rank) AS avg_rank, avg({_num('rating')}) AS avg_rating,
    CAST(trunc(avg({_num('review_link_text')})) AS BIGINT) AS avg_reviews, 0 AS perc_google
  FROM f
  WHERE is_google = 0 AND rating IS NOT NULL AND rating <> '' AND review_link_text IS NOT NULL AND review_link_text <> ''
  GROUP BY industry, domain),
latest AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT rs.*, row_number() OVER (PARTITION BY url ORDER BY created_date DESC) AS rn FROM rating_summaries rs)
  WHERE rn = 1),
lp0 AS (
  SELECT s.id, s.source, s.url, s.is_competitor, coalesce(b.industry, t.industry) AS industry, p.country_lookup,
    sm.num_ratings, sm.num_display_ratings, sm.overall_rating, sm.created_date
  FROM (SELECT DISTINCT * FROM source_listings) s
  LEFT JOIN business_locations b ON b.id = s.id
  LEFT JOIN tenants t ON t.id = b.tenant_id
  LEFT JOIN lp p ON p.id = s.id
  LEFT JOIN latest sm ON sm.url = s.url),
lp1 AS (
  SELECT lp0.*, w.weight FROM lp0
  LEFT JOIN source_weights w ON w.id = lp0.source AND w.industry = lp0.industry AND w.country = lp0.country_lookup),
lpf AS (
  SELECT l.*, x.id AS result_id, CASE WHEN x.id IS NULL THEN 0 ELSE 1 END AS in_serp,
    CASE WHEN length(x.rating_raw) > 2 THEN 1 ELSE 0 END AS has_review_info,
    x.rank, x.rating, x.review_link_text AS reviews,
    split_part({_after('trim(l.url)')}, '/', 1) AS subdomain
  FROM lp1 l LEFT JOIN f x ON x.location_id = l.id AND x.url = l.url),
lpd AS (SELECT lpf.*, {_domain('subdomain')} AS domain FROM lpf),
sd AS (SELECT source, domain, industry, country_lookup, weight, count(*) AS ct FROM lpd GROUP BY ALL),
ls AS (
  SELECT id, source, industry, is_competitor, country_lookup, count(*) AS ct, avg(num_ratings) AS num_ratings,
    avg(overall_rating) AS overall_rating
  FROM lpd GROUP BY id, source, industry, is_competitor, country_lookup),
dw AS (SELECT industry, domain, country_lookup, avg(weight) AS weight FROM lpd GROUP BY ALL),
sdw AS (SELECT industry, domain, source, country_lookup, avg(weight) AS weight FROM lpd GROUP BY ALL),
heavy AS (
  SELECT domain, country_lookup, industry, source, weight FROM (
    SELECT sd.*, row_number() OVER (PARTITION BY domain, country_lookup, industry ORDER BY weight DESC, source) AS rn
    FROM sd WHERE weight > 0 AND domain IS NOT NULL AND country_lookup IS NOT NULL AND industry IS NOT NULL)
  WHERE rn = 1),
goog AS (
  SELECT country_lookup, industry, max(weight) AS w FROM sd
  WHERE domain = 'places.example' AND weight > 0 AND country_lookup IS NOT NULL AND industry IS NOT NULL
  GROUP BY ALL),
en0 AS (
  SELECT f.*,
    coalesce(m.source, '') AS src,
    CASE WHEN m.id IS NULL THEN '' ELSE m.is_competitor END AS is_comp,
    CASE WHEN m.id IS NULL THEN 0 ELSE 1 END AS is_my_src,
    CASE WHEN b.ct IS NULL THEN 0 ELSE 1 END AS is_src2,
    CASE WHEN b.ct IS NULL THEN -1.0 ELSE b.avg_rating END AS src_base_rating,
    CASE WHEN b.ct IS NULL THEN -1 ELSE b.avg_reviews END AS src_base_reviews,
    CASE WHEN b.ct IS NULL THEN -1.0 ELSE b.avg_rank END AS src_avg_rank,
    coalesce(h.source, '') AS dom_src,
    coalesce(h.weight, 0.0) AS dom_wgt,
    CASE WHEN f.is_google = 1 THEN coalesce(g.w, 0.0) ELSE 0.0 END AS goog_wgt
  FROM f
  LEFT JOIN best_match m ON m.id = f.id
  LEFT JOIN bl b ON b.industry = f.industry AND b.domain = f.domain
  LEFT JOIN heavy h ON h.domain = f.domain AND h.country_lookup = f.country AND h.industry = f.industry
  LEFT JOIN goog g ON g.country_lookup = f.country AND g.industry = f.industry),
en1 AS (
  SELECT e.*, CASE WHEN e.goog_wgt > e.dom_wgt THEN 'GOOGLE_PLACES' ELSE e.dom_src END AS top_src,
    CASE WHEN s.ct IS NULL THEN 0 ELSE s.ct END AS sum_srcs,
    CASE WHEN s.ct IS NULL THEN 0.0 ELSE s.overall_rating END AS src_rating,
    CASE WHEN s.ct IS NULL THEN 0.0 ELSE s.num_ratings END AS src_revs
  FROM en0 e LEFT JOIN ls s ON s.id = e.location_id AND s.source = e.dom_src AND s.is_competitor = 'F'),
en AS (
  SELECT en1.*,
    CASE WHEN sum_srcs = 0 THEN 0.0 WHEN sum_srcs > 1 THEN 0.5
         ELSE 1 - abs(coalesce({_num('rating')}, 0.0) - coalesce(src_rating, 0.0) / 5)
              - CASE WHEN floor(0.85 * src_revs) < {_num('review_link_text')}
                      AND {_num('review_link_text')} < ceil(1.15 * src_revs) THEN 0.0 ELSE 0.3 END
    END AS src_match_score
  FROM en1),
gls AS (
  SELECT g.id AS location_id, g.is_competitor, w.industry, count(*) AS ct, avg(w.weight) AS avg_weight,
    avg(sm.num_ratings) AS avg_num_ratings, avg(sm.num_display_ratings) AS avg_num_display_ratings,
    avg(sm.overall_rating) AS avg_overall_rating, max(sm.created_date) AS max_created_date
  FROM (SELECT DISTINCT * FROM source_listings WHERE source LIKE 'GOOGLE%') g
  JOIN latest sm ON sm.url = g.url
  JOIN lp p ON p.id = g.id
  LEFT JOIN source_weights w ON w.id = g.source AND w.industry = p.industry AND w.country = p.country_lookup
  GROUP BY g.id, g.is_competitor, w.industry),
g2 AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT gls.*, row_number() OVER (PARTITION BY location_id ORDER BY industry NULLS LAST) AS rn
    FROM gls WHERE is_competitor = 'F')
  WHERE rn = 1),
obs AS (
  SELECT e.id, e.search_term_type, e.term, e.industry, e.search_date, e.location_id, e.rank, e.subrank, e.page,
    coalesce(g2.avg_weight, w.weight) AS weight,
    coalesce(g2.avg_weight, w.weight, dw.weight) AS weight2,
    e.dom_wgt, e.goog_wgt, e.domain, e.hp_count, e.is_hp, e.is_google, e.is_hp_domain, e.indent_count,
    CASE WHEN e.has_map THEN 1 ELSE 0 END AS has_map, e.is_comp, e.is_my_src, e.rating_num AS rating,
    coalesce(sm.overall_rating, g2.avg_overall_rating) AS overall_rating, e.src_base_rating, e.reviews_num AS reviews,
    coalesce(g2.avg_num_ratings, CAST(sm.num_ratings AS DOUBLE)) AS num_ratings, e.src_base_reviews, e.src_avg_rank,
    e.rating_raw, e.url
  FROM en e
  LEFT JOIN g2 ON g2.location_id = e.location_id AND e.is_google = 1
  LEFT JOIN source_weights w ON w.id = e.src AND w.industry = e.industry AND w.country = e.country
  LEFT JOIN dw ON dw.industry = e.industry AND dw.domain = e.domain AND dw.country_lookup = e.country
  LEFT JOIN latest sm ON sm.url = e.url),
searched AS (SELECT DISTINCT location_id FROM f WHERE location_id IS NOT NULL),
mh AS (
  SELECT b.id AS location_id, b.web AS url, '' AS search_term_type, b.name AS term, (SELECT d FROM as_of) AS search_date,
    -1 AS rank, 1.0 AS weight, 1 AS is_hp, 1 AS is_hp_domain, 0 AS is_google,
    CAST(NULL AS VARCHAR) AS industry, CAST(NULL AS VARCHAR) AS domain
  FROM business_locations b
  WHERE b.id IN (SELECT location_id FROM searched)
    AND NOT EXISTS (SELECT 1 FROM f WHERE f.location_id = b.id AND trim(b.web) = f.url_scrublastslash)),
ml AS (
  SELECT DISTINCT l.id AS location_id, l.url, l.industry, l.domain, l.weight, l.overall_rating, l.num_ratings,
    '' AS search_term_type, b.name AS term, (SELECT d FROM as_of) AS search_date, -1 AS rank, -1 AS page,
    -1 AS hp_count, l.weight AS weight2, l.weight AS dom_wgt, 0.0 AS goog_wgt, 0 AS is_hp, 0 AS is_hp_domain,
    CASE WHEN contains(l.source, 'GOOGLE') THEN 1 ELSE 0 END AS is_google, l.is_competitor AS is_comp,
    1 AS is_my_src, x.avg_rating AS src_base_rating, x.avg_reviews AS src_base_reviews, x.avg_rank AS src_avg_rank
  FROM lpd l
  JOIN business_locations b ON b.id = l.id
  LEFT JOIN bl x ON x.domain = l.domain AND x.industry = l.industry
  WHERE l.in_serp = 0 AND l.weight >= 0.01 AND l.id IN (SELECT location_id FROM searched)),
slots AS (
  SELECT search_term_type, term, industry, search_date, location_id, rank, subrank, page, weight, weight2, dom_wgt,
    goog_wgt, domain, hp_count, is_hp, is_google, is_hp_domain, indent_count, has_map, is_comp, is_my_src, rating,
    overall_rating, src_base_rating, reviews, num_ratings, src_base_reviews, src_avg_rank, rating_raw, url
  FROM obs
  UNION
  SELECT search_term_type, term, industry, search_date, location_id, rank, 0, page, weight, weight2, dom_wgt,
    goog_wgt, domain, hp_count, is_hp, is_google, is_hp_domain, 0, 0, is_comp, is_my_src, NULL, overall_rating,
    src_base_rating, NULL, num_ratings, src_base_reviews, src_avg_rank, NULL, url
  FROM ml
  UNION
  SELECT search_term_type, term, industry, search_date, location_id, rank, 0, -1, weight, 1.0, 0.0, 0.0, domain, -1,
    is_hp, is_google, is_hp_domain, 0, 0, '', 0, -1.0, NULL, -1.0, -1.0, -1.0, -1, -1.0, NULL, url
  FROM mh),
sw0 AS (
  SELECT s.*, p.pos_parameter / 2 AS w_rank, coalesce(bd.bad_value, 0.0) AS bad,
    least(1.0, s.indent_count / 4.0) AS pi, least(s.indent_count / 3.0, 2.0) AS il
  FROM slots s LEFT JOIN position_weights p ON p.position = s.rank LEFT JOIN bad_domains bd ON bd.domain = s.domain),
sw1 AS (
  SELECT sw0.*,
    greatest((is_google + has_map + pi) / 4, is_hp, is_hp_domain / 2) * (is_hp / 2 + is_hp_domain / 2 + 0.75 * il + 1.5 * has_map) AS w_hp,
    greatest((is_google + has_map) / 4, is_hp, is_hp_domain / 2) * (is_hp / 2 + is_hp_domain / 2 + 1.5 * has_map) AS w_map,
    greatest(pi / 4, is_hp, is_hp_domain / 2) * (is_hp / 2 + is_hp_domain / 2 + 0.75 * il) AS w_indent,
    coalesce((CASE WHEN subrank > 0 THEN 0.5 ELSE 1.0 END) * (3 * greatest(dom_wgt, goog_wgt) + 0.25), 0.0) AS w_src,
    0.2 * is_hp_domain + 0.75 * bad AS w_else,
    CASE WHEN weight2 > 0 OR is_google = 1
         THEN greatest(0.7, least(1.2, (coalesce(reviews, 0.0) + 10) / 40)) ELSE 0.0 END AS net_ct,
    CASE WHEN is_google = 1 THEN coalesce(rating, overall_rating) / 5 WHEN weight2 > 0 THEN rating END AS cr,
    CASE WHEN is_google = 1 OR weight2 > 0 THEN 1 ELSE 0 END AS has_cr,
    (CASE WHEN is_comp = 'T' THEN -1.0 ELSE 0.0 END)
      + (CASE WHEN is_comp = 'F' OR is_hp_domain = 1 THEN 1.0 ELSE 0.7 END) AS net_me_not_me
  FROM sw0),
sw2 AS (
  SELECT sw1.*,
    CASE WHEN has_cr = 0 THEN 0.0 WHEN cr IS NULL OR cr = 0 THEN 0.4
         ELSE least(1.2, greatest(-0.2, cr - 0.4) / 0.5) END AS net_rating
  FROM sw1),
ss AS (
  SELECT sw2.*, (w_hp + w_src * net_ct * net_rating) * net_me_not_me AS slot_score,
    w_rank * ((w_hp + w_src * net_ct * net_rating) * net_me_not_me + w_else) AS slot_agg
  FROM sw2),
ds AS (
  SELECT s.search_term_type, b.tenant_id, s.term, s.location_id, s.industry, s.search_date, s.domain, s.is_google,
    count(CASE WHEN s.rank > 0 THEN 1 END) AS num_results,
    sum(s.is_hp) AS num_hp,
    count(CASE WHEN s.w_hp > 0 THEN 1 END) AS ct_like_hp,
    max((s.w_hp + s.net_me_not_me) * s.w_rank) AS max_hp_score,
    max(least(1.5, s.w_map)) AS max_w_map,
    max((s.w_indent + s.net_me_not_me) * s.w_rank) AS max_w_indent,
    max(s.w_src * s.net_ct * s.net_rating * s.net_me_not_me * s.w_rank) AS max_src_score,
    max(s.w_src * s.net_ct * s.net_rating * s.net_me_not_me * s.w_rank * s.is_google) AS max_goog_score,
    sum(s.w_rank * s.w_else) AS w_else,
    max(s.indent_count) AS max_indents,
    max(s.has_map) AS max_map,
    max(s.hp_count) AS hp_count,
    sum(s.is_hp * s.is_google) AS hp_google,
    sum(s.is_hp * s.is_google * s.overall_rating) AS hp_goog_rating,
    sum(s.is_hp * s.is_google * s.reviews) AS hp_reviews,
    max(CASE WHEN s.net_me_not_me = 1 AND s.is_hp_domain = 0 THEN 1 ELSE 0 END) AS is_my_src,
    CASE WHEN max(CASE WHEN b.id IS NOT NULL AND b.web IS NULL THEN 1 ELSE 0 END) = 1 THEN -1
         ELSE max(CASE WHEN s.is_hp = 1 THEN 1 ELSE 0 END) END AS hp_group
  FROM ss s LEFT JOIN business_locations b ON b.id = s.location_id
  WHERE s.rank >= 0
  GROUP BY s.search_term_type, b.tenant_id, s.term, s.location_id, s.industry, s.search_date, s.domain, s.is_google),
sc0 AS (
  SELECT search_term_type, tenant_id, term, location_id, industry, search_date,
    sum(num_results) AS num_results, sum(num_hp) AS num_hp, sum(ct_like_hp) AS ct_like_hp,
    max(max_hp_score) AS max_hp_score,
    sum(CASE WHEN is_google = 0 THEN max_src_score ELSE 0.0 END) AS sum_src_score,
    max(max_goog_score) AS max_goog_score, sum(w_else) AS w_else, max(max_indents) AS max_indents,
    max(max_map) AS max_map, sum(hp_google) AS hp_google, sum(hp_goog_rating) AS hp_goog_rating,
    sum(hp_reviews) AS hp_reviews, max(hp_group) AS hp_group,
    max(max_w_map) + max(max_w_indent) + sum(CASE WHEN is_google = 0 THEN max_src_score ELSE 0.0 END)
      + max(max_goog_score) + sum(w_else) AS tot_score,
    max(max_w_map) + max(max_w_indent) + sum(CASE WHEN is_google = 0 THEN abs(max_src_score) ELSE 0.0 END)
      + max(abs(max_goog_score)) + sum(abs(w_else)) AS tot_abs_score,
    count(CASE WHEN is_google = 0 AND max_src_score > 0 THEN 1 END) AS num_srcs,
    count(CASE WHEN is_google = 0 AND is_my_src = 1 THEN 1 END) AS num_my_srcs
  FROM ds GROUP BY search_term_type, tenant_id, term, location_id, industry, search_date),
sc AS (
  SELECT sc0.*, 2 * num_my_srcs - num_srcs AS src_diff, CASE WHEN num_results < 11 THEN 1 ELSE 0 END AS flag_results
  FROM sc0),
vs0 AS (
  SELECT sc.*, round(tot_score, 9) AS t, p.score AS prior
  FROM sc LEFT JOIN prior_scores p ON p.id = sc.location_id),
vs1 AS (
  SELECT vs0.*,
    CASE WHEN t IS NULL THEN NULL ELSE CAST(trunc(greatest(0.0, least(999.0,
      CASE WHEN t < 1 THEN 190 + 30 * (t - 1) WHEN t < 7 THEN 190 + 110 * (t - 1) ELSE 850 + 50 * (t - 7) END))) AS INTEGER)
    END AS serp_score
  FROM vs0),
vs AS (
  SELECT search_term_type, tenant_id, term, location_id, industry, search_date, tot_score, tot_abs_score, serp_score,
    CAST(floor((serp_score + 50) / 100) * 100 AS INTEGER) AS serp_score_gp,
    1000 * prior AS old_rep_score,
    0.95 * (1000 * prior) + 0.05 * serp_score AS new_rep_score,
    CAST(trunc(0.95 * (1000 * prior) + 0.05 * serp_score - 1000 * prior) AS INTEGER) AS score_change,
    CASE WHEN prior = 0 THEN 1 ELSE 0 END AS flag_no_reviews
  FROM vs1),
best AS (
  SELECT v.* FROM vs v
  JOIN (SELECT location_id, max(round(tot_abs_score, 9)) AS m FROM vs
        WHERE location_id IS NOT NULL AND tot_abs_score IS NOT NULL GROUP BY location_id) x
    ON x.location_id = v.location_id AND round(v.tot_abs_score, 9) = x.m)
"""

HOMEPAGE_COUNTS_SQL = "SELECT web, count(*) AS hp_count FROM business_locations GROUP BY web"

LOCATION_PROFILE_SQL = SCORING_CTES + "SELECT id, tenant_id, country, country_lookup, industry, web, hp_count FROM lp"

CANONICAL_URLS_SQL = (
    SCORING_CTES + "SELECT id, url, url_scrubhttp, url_scrublastslash, canonical, subdomain, domain FROM u3"
)

REVIEW_NUMBER_PARSE_SQL = SCORING_CTES + "SELECT id, rating_raw, rating_num, reviews_num FROM f"

RESULT_LOCATIONS_SQL = SCORING_CTES + "SELECT id, location_id, industry, country, hp, hp_count FROM f"

HOMEPAGE_FLAGS_SQL = SCORING_CTES + "SELECT id, is_hp, is_hp_domain, is_google FROM f"

LISTING_MATCH_SQL = SCORING_CTES + (
    "SELECT f.id, coalesce(m.source, '') AS src, CASE WHEN m.id IS NULL THEN '' ELSE m.is_competitor END AS is_comp, "
    "CASE WHEN m.id IS NULL THEN 0 ELSE 1 END AS is_my_src FROM f LEFT JOIN best_match m ON m.id = f.id"
)

HOMEPAGE_RANK_SQL = SCORING_CTES + (
    "SELECT location_id, search_term_type, term, search_date, "
    "coalesce(min(CASE WHEN is_hp_domain = 1 THEN rank END), 99) AS min_hp_rank, sum(is_hp) AS sum_is_hp, "
    "count(*) AS ct FROM f WHERE location_id IS NOT NULL GROUP BY ALL"
)

DOMAIN_BASELINES_SQL = SCORING_CTES + "SELECT * FROM bl"

TENANT_COUNTS_SQL = "SELECT tenant_id, count(DISTINCT id) AS ct FROM serp_results GROUP BY tenant_id"

INDUSTRY_COUNTS_SQL = SCORING_CTES + "SELECT industry, count(*) AS ct FROM f GROUP BY industry"

TERM_VOLUME_SQL = (
    "SELECT term, count(*) AS ct, avg(total_search_count) AS avg_tsc, min(total_search_count) AS min_tsc "
    "FROM (SELECT DISTINCT * FROM serp_results) GROUP BY term"
)

DISTINCT_SEARCHES_SQL = SCORING_CTES + "SELECT DISTINCT location_id, term, search_term_type FROM f"

GOOGLE_LISTING_STATS_SQL = SCORING_CTES + "SELECT * FROM gls"

LISTING_PROFILE_SQL = SCORING_CTES + (
    "SELECT id, source, url, is_competitor, industry, country_lookup, weight, num_ratings, num_display_ratings, "
    "overall_rating, created_date, result_id, in_serp, has_review_info, rank, rating, reviews, subdomain, domain FROM lpd"
)

SOURCE_DOMAINS_SQL = SCORING_CTES + "SELECT * FROM sd"
LISTING_STATS_SQL = SCORING_CTES + "SELECT * FROM ls"
DOMAIN_WEIGHTS_SQL = SCORING_CTES + "SELECT * FROM dw"
SOURCE_DOMAIN_WEIGHTS_SQL = SCORING_CTES + "SELECT * FROM sdw"
SOURCE_DOMAIN_COUNTS_SQL = SCORING_CTES + (
    "SELECT industry, source, domain, weight, count(*) AS ct FROM lpd GROUP BY industry, source, domain, weight"
)

RESULT_BASELINES_SQL = SCORING_CTES + "SELECT id, is_src2, src_base_rating, src_base_reviews, src_avg_rank FROM en"
RESULT_SOURCE_WEIGHTS_SQL = SCORING_CTES + "SELECT id, dom_src, dom_wgt, goog_wgt, top_src FROM en"
RESULT_LISTING_STATS_SQL = SCORING_CTES + "SELECT id, sum_srcs, src_rating, src_revs FROM en"
LISTING_MATCH_SCORE_SQL = SCORING_CTES + "SELECT id, src_match_score FROM en"

ENRICHED_RESULTS_SQL = SCORING_CTES + (
    "SELECT id, url, rank, location_id, industry, country, hp, hp_count, canonical, domain, is_hp, is_hp_domain, "
    "is_google, src, is_comp, is_my_src, is_src2, src_base_rating, src_base_reviews, src_avg_rank, dom_src, dom_wgt, "
    "goog_wgt, top_src, sum_srcs, src_rating, src_revs, src_match_score FROM en"
)

LOCATION_COUNTS_SQL = SCORING_CTES + "SELECT location_id, count(*) AS ct FROM en GROUP BY location_id"

OBSERVED_SLOTS_SQL = SCORING_CTES + "SELECT * FROM obs"
MISSING_HOMEPAGES_SQL = SCORING_CTES + "SELECT * FROM mh"
MISSING_LISTINGS_SQL = SCORING_CTES + "SELECT * FROM ml"
SLOTS_SQL = SCORING_CTES + "SELECT * FROM slots"

SLOT_WEIGHTS_SQL = SCORING_CTES + (
    "SELECT location_id, search_term_type, term, search_date, rank, subrank, domain, url, w_rank, w_hp, w_map, "
    "w_indent, w_src, w_else FROM ss"
)
SLOT_SIGNALS_SQL = SCORING_CTES + (
    "SELECT location_id, search_term_type, term, search_date, rank, subrank, domain, url, net_ct, net_rating, "
    "net_me_not_me, CASE WHEN is_hp = 1 THEN (CASE WHEN rank > 0 THEN 'HP match' ELSE 'HP not match' END) "
    "WHEN is_my_src > 0 THEN (CASE WHEN rank > 0 THEN 'src pos' ELSE 'src 0' END) "
    "WHEN weight2 > 0 THEN 'src other' ELSE 'else' END AS cat, CASE WHEN rank > 0 THEN 1 ELSE 0 END AS in_serp FROM ss"
)
SLOT_SCORES_SQL = SCORING_CTES + (
    "SELECT location_id, search_term_type, term, search_date, rank, subrank, domain, url, slot_score, slot_agg FROM ss"
)
DOMAIN_SCORES_SQL = SCORING_CTES + "SELECT * FROM ds"
SEARCH_SCORES_SQL = SCORING_CTES + "SELECT * FROM sc"
VISIBILITY_SCORES_SQL = SCORING_CTES + "SELECT * FROM vs"
SEARCH_VISIBILITY_SCORING_SQL = VISIBILITY_SCORES_SQL
BEST_SEARCH_SCORES_SQL = SCORING_CTES + "SELECT * FROM best"
LOCATION_MAX_SCORE_SQL = SCORING_CTES + "SELECT location_id, max(tot_abs_score) AS max_abs_score FROM sc GROUP BY location_id"
TERM_COUNTS_SQL = SCORING_CTES + "SELECT term, count(*) AS ct FROM best GROUP BY term"
LOCATION_SCORE_TREND_SQL = SCORING_CTES + (
    "SELECT location_id, search_term_type, search_date, max(serp_score) AS best_serp_score, count(*) AS searches, "
    "avg(serp_score) AS avg_serp_score FROM vs WHERE location_id IS NOT NULL AND serp_score IS NOT NULL GROUP BY ALL"
)

LOCATION_SOURCE_RANK_SQL = """
SELECT id AS location_id, source, weight, country AS country_lookup, industry,
  CAST(rank() OVER (PARTITION BY id ORDER BY weight DESC) AS INTEGER) AS src_rank
FROM (SELECT DISTINCT ON (id, source) * FROM location_source_weights) w
WHERE weight >= 0.01 AND id IN (SELECT id FROM business_locations)
"""

INDUSTRY_SOURCE_RANK_SQL = """
SELECT id AS source, industry, country, weight,
  CAST(rank() OVER (PARTITION BY country, industry ORDER BY weight DESC) AS INTEGER) AS src_rank
FROM source_weights WHERE weight > 0.01
"""

LOCATION_INDUSTRY_SOURCES_SQL = SCORING_CTES + f"""
, isr AS ({INDUSTRY_SOURCE_RANK_SQL})
SELECT lp.id AS location_id, isr.source, isr.weight, isr.src_rank
FROM lp JOIN isr ON isr.industry = lp.industry AND isr.country = lp.country
"""

SOURCE_COVERAGE_SQL = f"""
WITH lsr AS ({LOCATION_SOURCE_RANK_SQL}),
own AS (SELECT DISTINCT id, source, url FROM source_listings WHERE is_competitor = 'F')
SELECT lsr.location_id, lsr.source, lsr.src_rank, lsr.weight, own.url
FROM lsr LEFT JOIN own ON own.id = lsr.location_id AND own.source = lsr.source
"""

MISSING_SOURCE_LISTINGS_SQL = f"""
WITH cov AS ({SOURCE_COVERAGE_SQL})
SELECT cov.location_id, cov.source, cov.src_rank, cov.weight, b.name
FROM cov JOIN business_locations b ON b.id = cov.location_id WHERE cov.url IS NULL
"""

SEARCH_SUMMARY_SQL = SCORING_CTES + """
SELECT search_term_type, term, location_id, count(*) AS ct, sum(is_hp) AS sum_is_hp, sum(is_my_src) AS sum_my_srcs,
  count(CASE WHEN is_google = 1 OR domain = 'places.example' THEN 1 END) AS sum_google,
  count(CASE WHEN is_hp_domain = 1 AND (is_google = 1 OR domain = 'places.example') THEN 1 END) AS sum_google_hp,
  min(CASE WHEN is_hp_domain = 1 THEN rank ELSE 99 END) AS min_hp_rank,
  count(CASE WHEN is_hp_domain = 1 AND is_google = 1 AND NOT coalesce(has_map, false) THEN 1 END) AS hp_missing_rhs,
  sum(CASE WHEN is_hp_domain = 1 AND indent_count > 3 THEN indent_count ELSE 0 END) AS hp_indents,
  count(CASE WHEN domain IN (SELECT domain FROM bad_domains) THEN 1 END) AS neg_content_ct,
  min(CASE WHEN domain IN (SELECT domain FROM bad_domains) THEN rank ELSE 99 END) AS neg_content_worst_rank
FROM en GROUP BY search_term_type, term, location_id
"""

KNOWN_URLS_SQL = SCORING_CTES + """
SELECT s.id AS location_id, s.source, s.url, s.is_competitor, sm.num_ratings, sm.num_display_ratings,
  sm.num_scored_ratings, sm.overall_rating
FROM (SELECT DISTINCT * FROM source_listings) s
JOIN business_locations b ON b.id = s.id
JOIN latest sm ON sm.url = s.url
WHERE b.tenant_id IN (SELECT tenant_id FROM serp_results)
"""

RESULT_MOVEMENTS_SQL = SCORING_CTES + """
, pg AS (
  SELECT location_id, search_term_type, term, search_date, canonical AS page, min(rank) AS rank
  FROM f WHERE location_id IS NOT NULL AND url IS NOT NULL GROUP BY ALL),
pr AS (
  SELECT a.location_id, a.search_term_type, a.term, a.search_date, max(b.search_date) AS previous_date
  FROM (SELECT DISTINCT location_id, search_term_type, term, search_date FROM pg) a
  JOIN (SELECT DISTINCT location_id, search_term_type, term, search_date FROM pg) b
    USING (location_id, search_term_type, term) WHERE b.search_date < a.search_date GROUP BY ALL),
cur AS (SELECT pr.*, pg.page, pg.rank FROM pr JOIN pg USING (location_id, search_term_type, term, search_date)),
old AS (
  SELECT pr.*, pg.page, pg.rank FROM pr JOIN pg ON pg.location_id = pr.location_id AND pg.term = pr.term
    AND pg.search_term_type = pr.search_term_type AND pg.search_date = pr.previous_date)
SELECT location_id, search_term_type, term, search_date, page, previous_date, cur.rank AS rank, old.rank AS previous_rank,
  CASE WHEN old.rank IS NULL THEN 'new' WHEN cur.rank IS NULL THEN 'gone' WHEN cur.rank < old.rank THEN 'up'
       WHEN cur.rank > old.rank THEN 'down' ELSE 'same' END AS movement
FROM cur FULL JOIN old USING (location_id, search_term_type, term, search_date, page, previous_date)
"""

DOMAIN_VISIBILITY_SHARE_SQL = SCORING_CTES + """
, dr AS (
  SELECT industry, location_id, search_term_type, term, search_date, domain, min(rank) AS rank FROM f
  WHERE location_id IS NOT NULL AND industry IS NOT NULL AND domain IS NOT NULL GROUP BY ALL),
dv AS (
  SELECT industry, search_term_type, CAST(date_trunc('week', search_date) AS DATE) AS week_start, domain,
    count(*) AS searches, sum(coalesce(pos_parameter, 0.0)) AS visibility
  FROM dr LEFT JOIN position_weights ON position = rank GROUP BY ALL)
SELECT *, visibility / nullif(sum(visibility) OVER (PARTITION BY industry, search_term_type, week_start), 0) AS share FROM dv
"""

REVIEW_TARGETS_CTES = SCORING_CTES + """
, own_reviews AS (
  SELECT id, sum(coalesce(num_ratings, 0)) AS reviews, avg(overall_rating) AS avg_rating
  FROM (SELECT DISTINCT id, url FROM source_listings WHERE is_competitor = 'F') JOIN latest USING (url) GROUP BY id),
rt AS (
  SELECT lp.id AS location_id, lp.industry, i.category, CAST(coalesce(o.reviews, 0) AS BIGINT) AS reviews, o.avg_rating,
    t.average_star_rating,
    CASE WHEN t.min_number_total_reviews IS NOT NULL THEN greatest(t.min_number_total_reviews - coalesce(o.reviews, 0), 0) END AS to_minimum,
    CASE WHEN t.ideal_review_num IS NOT NULL THEN greatest(t.ideal_review_num - coalesce(o.reviews, 0), 0) END AS to_ideal
  FROM lp LEFT JOIN own_reviews o ON o.id = lp.id LEFT JOIN industries i ON i.id = lp.industry
  LEFT JOIN industry_thresholds t ON t.id = lp.industry AND t.country = 'DEFAULT')
, alerts AS (
  SELECT location_id, domain, min(search_date) AS first_seen, max(search_date) AS last_seen, min(rank) AS best_rank,
    count(*) AS results, max(bad_value) AS bad_value
  FROM f JOIN bad_domains USING (domain) WHERE location_id IS NOT NULL GROUP BY ALL)
"""
REVIEW_TARGETS_SQL = REVIEW_TARGETS_CTES + "SELECT * FROM rt"
NEGATIVE_CONTENT_ALERTS_SQL = REVIEW_TARGETS_CTES + "SELECT * FROM alerts"

TENANT_SCORECARD_SQL = REVIEW_TARGETS_CTES + f"""
, gaps AS ({MISSING_SOURCE_LISTINGS_SQL})
SELECT lp.tenant_id, count(*) AS locations,
  count(CASE WHEN id IN (SELECT location_id FROM searched) THEN 1 END) AS searched,
  count(CASE WHEN id IN (SELECT location_id FROM f WHERE is_hp_domain = 1 AND rank < 99 AND location_id IS NOT NULL) THEN 1 END) AS found,
  avg((SELECT max(serp_score) FROM best WHERE best.location_id = lp.id)) AS avg_serp_score,
  coalesce(sum((SELECT count(*) FROM gaps WHERE gaps.location_id = lp.id)), 0) AS listing_gaps,
  count(CASE WHEN id IN (SELECT location_id FROM rt WHERE to_minimum > 0) THEN 1 END) AS below_minimum,
  coalesce(sum((SELECT sum(results) FROM alerts WHERE alerts.location_id = lp.id)), 0) AS complaint_results
FROM lp GROUP BY lp.tenant_id
"""

# Name -> reference SQL, for every query above.
ORACLES: dict[str, str] = {
    "homepage_counts": HOMEPAGE_COUNTS_SQL,
    "location_profile": LOCATION_PROFILE_SQL,
    "canonical_urls": CANONICAL_URLS_SQL,
    "review_number_parse": REVIEW_NUMBER_PARSE_SQL,
    "result_locations": RESULT_LOCATIONS_SQL,
    "homepage_flags": HOMEPAGE_FLAGS_SQL,
    "listing_match": LISTING_MATCH_SQL,
    "homepage_rank": HOMEPAGE_RANK_SQL,
    "domain_baselines": DOMAIN_BASELINES_SQL,
    "tenant_counts": TENANT_COUNTS_SQL,
    "industry_counts": INDUSTRY_COUNTS_SQL,
    "term_volume": TERM_VOLUME_SQL,
    "distinct_searches": DISTINCT_SEARCHES_SQL,
    "google_listing_stats": GOOGLE_LISTING_STATS_SQL,
    "listing_profile": LISTING_PROFILE_SQL,
    "source_domains": SOURCE_DOMAINS_SQL,
    "listing_stats": LISTING_STATS_SQL,
    "domain_weights": DOMAIN_WEIGHTS_SQL,
    "source_domain_weights": SOURCE_DOMAIN_WEIGHTS_SQL,
    "source_domain_counts": SOURCE_DOMAIN_COUNTS_SQL,
    "result_baselines": RESULT_BASELINES_SQL,
    "result_source_weights": RESULT_SOURCE_WEIGHTS_SQL,
    "result_listing_stats": RESULT_LISTING_STATS_SQL,
    "listing_match_score": LISTING_MATCH_SCORE_SQL,
    "enriched_results": ENRICHED_RESULTS_SQL,
    "location_counts": LOCATION_COUNTS_SQL,
    "observed_slots": OBSERVED_SLOTS_SQL,
    "missing_homepages": MISSING_HOMEPAGES_SQL,
    "missing_listings": MISSING_LISTINGS_SQL,
    "slots": SLOTS_SQL,
    "slot_weights": SLOT_WEIGHTS_SQL,
    "slot_signals": SLOT_SIGNALS_SQL,
    "slot_scores": SLOT_SCORES_SQL,
    "domain_scores": DOMAIN_SCORES_SQL,
    "search_scores": SEARCH_SCORES_SQL,
    "visibility_scores": VISIBILITY_SCORES_SQL,
    "search_visibility_scoring": SEARCH_VISIBILITY_SCORING_SQL,
    "best_search_scores": BEST_SEARCH_SCORES_SQL,
    "location_max_score": LOCATION_MAX_SCORE_SQL,
    "term_counts": TERM_COUNTS_SQL,
    "location_score_trend": LOCATION_SCORE_TREND_SQL,
    "location_source_rank": LOCATION_SOURCE_RANK_SQL,
    "industry_source_rank": INDUSTRY_SOURCE_RANK_SQL,
    "location_industry_sources": LOCATION_INDUSTRY_SOURCES_SQL,
    "source_coverage": SOURCE_COVERAGE_SQL,
    "missing_source_listings": MISSING_SOURCE_LISTINGS_SQL,
    "search_summary": SEARCH_SUMMARY_SQL,
    "known_urls": KNOWN_URLS_SQL,
    "result_movements": RESULT_MOVEMENTS_SQL,
    "domain_visibility_share": DOMAIN_VISIBILITY_SHARE_SQL,
    "review_targets": REVIEW_TARGETS_SQL,
    "tenant_scorecard": TENANT_SCORECARD_SQL,
}
