SELECT row_id, hits, pageviews, bounces, newVisits AS new_visits, revenue, is_buying AS bought FROM train
