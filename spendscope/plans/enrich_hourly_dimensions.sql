-- Every hourly row with its six dimension names.
SELECT h.*, p.partner_name, a.advertiser_name, c.campaign_name, g.ad_group_name, m.marketplace_name, t.device_type_name
FROM delivery_hourly h
LEFT JOIN partners p ON h.partner_id = p.partner_id
LEFT JOIN advertisers a ON h.advertiser_id = a.advertiser_id
LEFT JOIN campaigns c ON h.campaign_id = c.campaign_id
LEFT JOIN ad_groups g ON h.ad_group_id = g.ad_group_id
LEFT JOIN marketplaces m ON h.marketplace_id = m.marketplace_id
LEFT JOIN device_types t ON h.device_type_id = t.device_type_id
