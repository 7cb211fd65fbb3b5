-- with: growth_view
-- Analysis profile excl_trust_funds over 2019-Q1..2026-Q1: private lines, named exclusions,
-- plot levels exclude/aggregate and line 59 removed.
SELECT v.line_id, l.industry_name, l.indent_level, l.is_private, l.plot_level, v.period,
       v.quantity_growth, v.price_growth, v.qp_ratio
FROM growth_view v LEFT JOIN industry_lines l ON l.line_id = v.line_id
WHERE coalesce(l.is_private, false)
  AND v.period BETWEEN '2019-Q1' AND '2026-Q1'
  AND NOT coalesce(lower(l.industry_name) IN ('government', 'gross domestic product', 'real estate',
        'rental and leasing services and lessors of intangible assets'), false)
  AND NOT coalesce(l.plot_level IN ('exclude', 'aggregate'), false)
  AND v.line_id <> 59
